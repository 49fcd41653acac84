WITH attempts AS (SELECT DISTINCT * FROM fetch_log),
daily AS (
  SELECT mirror_id, CAST(timezone('UTC', started_at) AS DATE) AS day, count(*) AS n_attempts,
         count(*) FILTER (WHERE error IS NULL AND content_type = 'application/octet-stream') AS n_accepted,
         count(*) FILTER (WHERE error IS NOT NULL) AS n_errors, avg(elapsed_ms) AS mean_elapsed_ms
  FROM attempts GROUP BY 1, 2
)
SELECT m.mirror_id, m.label, d.day, CAST(coalesce(d.n_attempts, 0) AS BIGINT) AS n_attempts,
       CAST(coalesce(d.n_accepted, 0) AS BIGINT) AS n_accepted, CAST(coalesce(d.n_errors, 0) AS BIGINT) AS n_errors,
       CASE WHEN coalesce(d.n_attempts, 0) > 0 THEN d.n_accepted / d.n_attempts END AS accept_rate,
       d.mean_elapsed_ms
FROM mirrors m LEFT JOIN daily d USING (mirror_id)
