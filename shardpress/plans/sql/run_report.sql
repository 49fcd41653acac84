WITH rows AS (SELECT DISTINCT * FROM run_ledger)
SELECT run_id, CAST(count(*) FILTER (WHERE status = 'ok') AS BIGINT) AS n_ok,
       CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS n_failed,
       CAST(sum(n_records) FILTER (WHERE status = 'ok') AS BIGINT) AS n_records,
       CAST(sum(elapsed_ms) AS BIGINT) AS total_elapsed_ms,
       timezone('UTC', min(finished_at)) AS started, timezone('UTC', max(finished_at)) AS ended
FROM rows GROUP BY run_id
