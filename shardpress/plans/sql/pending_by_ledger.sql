WITH
-- include: listing
, latest AS (
  SELECT shard_key, arg_max(status, (finished_at, run_id)) AS last_status FROM run_ledger GROUP BY shard_key
)
SELECT m.name, m.shard_key, m.size_bytes, l.last_status
FROM manifest m LEFT JOIN latest l USING (shard_key)
WHERE NOT EXISTS (SELECT 1 FROM run_ledger r WHERE r.shard_key = m.shard_key AND r.status = 'ok')
