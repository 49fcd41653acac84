WITH
-- include: listing
, stored AS (
  SELECT DISTINCT regexp_replace(file_name, '-part-[0-9]{5}$', '') AS shard_key
  FROM store_files WHERE path = '/data/dumps/store/' || file_name
)
SELECT m.name, m.shard_key,
       CASE WHEN EXISTS (SELECT 1 FROM run_ledger r WHERE r.shard_key = m.shard_key) THEN 'failed'
            WHEN m.shard_key IN (SELECT shard_key FROM stored) THEN 'uncommitted'
            ELSE 'new' END AS reason
FROM manifest m
WHERE NOT EXISTS (SELECT 1 FROM run_ledger r WHERE r.shard_key = m.shard_key AND r.status = 'ok')
