WITH attempts AS (SELECT DISTINCT * FROM fetch_log)
SELECT name, CAST(count(*) AS BIGINT) AS n_attempts,
       bool_or(coalesce(error IS NULL AND content_type = 'application/octet-stream', false)) AS accepted,
       timezone('UTC', max(started_at)) AS last_attempt_at
FROM attempts GROUP BY name
