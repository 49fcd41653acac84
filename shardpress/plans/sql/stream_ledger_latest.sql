WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY shard_key ORDER BY finished_at DESC, run_id DESC) AS rn FROM run_ledger
)
SELECT shard_key, run_id, timezone('UTC', finished_at) AS finished_at, status, n_records FROM ranked WHERE rn = 1
