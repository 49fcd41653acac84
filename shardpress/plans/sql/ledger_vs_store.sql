WITH stored AS (
  SELECT DISTINCT regexp_replace(file_name, '-part-[0-9]{5}$', '') AS shard_key FROM store_files
  WHERE path = '/data/dumps/store/' || file_name AND length > 0
),
ok AS (SELECT DISTINCT shard_key FROM run_ledger WHERE status = 'ok')
SELECT coalesce(s.shard_key, o.shard_key) AS shard_key,
       CASE WHEN s.shard_key IS NULL THEN 'ledger_only' ELSE 'store_only' END AS state
FROM stored s FULL OUTER JOIN ok o USING (shard_key)
WHERE s.shard_key IS NULL OR o.shard_key IS NULL
