WITH ok AS (
  SELECT DISTINCT run_id, finished_at, name, shard_key, n_parts, n_records FROM run_ledger WHERE status = 'ok'
),
files AS (
  SELECT regexp_replace(file_name, '-part-[0-9]{5}$', '') AS shard_key, count(*) AS n_files,
         CASE WHEN count(*) = count(n_lines) THEN sum(n_lines) END AS n_lines
  FROM store_files LEFT JOIN store_lines USING (path)
  WHERE path = '/data/dumps/store/' || file_name GROUP BY ALL
)
SELECT o.run_id, o.name, o.shard_key, o.n_parts, coalesce(f.n_files, 0) AS n_files,
       coalesce(f.n_files, 0) = o.n_parts AS parts_ok, o.n_records,
       CAST(CASE WHEN f.n_files IS NULL THEN 0 ELSE f.n_lines END AS BIGINT) AS n_lines,
       CASE WHEN f.n_files IS NULL THEN 0 ELSE f.n_lines END = o.n_records AS records_ok,
       NOT EXISTS (SELECT 1 FROM ok l WHERE l.shard_key = o.shard_key
                   AND (l.finished_at, l.run_id) > (o.finished_at, o.run_id)) AS is_latest
FROM ok o LEFT JOIN files f USING (shard_key)
