latest_ok AS (
  SELECT shard_key, arg_max(n_parts, (finished_at, run_id)) AS n_parts FROM run_ledger WHERE status = 'ok' GROUP BY shard_key
),
expected AS (
  SELECT shard_key, n_parts, unnest(range(n_parts)) AS part_no FROM latest_ok WHERE n_parts > 0
),
expected_names AS (
  SELECT *, CASE WHEN n_parts = 1 THEN shard_key ELSE shard_key || '-part-' || lpad(CAST(part_no AS VARCHAR), 5, '0') END AS expected_name
  FROM expected
),
direct AS (
  SELECT * FROM store_files WHERE path = '/data/dumps/store/' || file_name
)
