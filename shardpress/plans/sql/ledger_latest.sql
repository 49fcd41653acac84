WITH rows AS (SELECT DISTINCT * FROM run_ledger),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY shard_key ORDER BY finished_at DESC, run_id DESC) AS rn,
         count(DISTINCT run_id) OVER (PARTITION BY shard_key) AS n_runs,
         bool_or(status = 'ok') OVER (PARTITION BY shard_key) AS ever_ok
  FROM rows
)
SELECT shard_key, name, run_id, timezone('UTC', finished_at) AS finished_at, status, n_records, n_parts, elapsed_ms,
       CAST(n_runs AS BIGINT) AS n_runs, ever_ok
FROM ranked WHERE rn = 1
