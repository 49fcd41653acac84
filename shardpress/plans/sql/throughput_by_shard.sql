WITH
-- include: listing
, rows AS (SELECT DISTINCT * FROM run_ledger)
SELECT r.run_id, r.name, m.size_bytes, r.elapsed_ms,
       m.size_bytes / 1048576.0 / (r.elapsed_ms / 1000.0) AS mib_per_s
FROM rows r JOIN manifest m USING (name)
WHERE r.status = 'ok' AND r.elapsed_ms > 0 AND m.size_bytes IS NOT NULL
