attempts AS (
  SELECT DISTINCT * FROM fetch_log
),
numbered AS (
  SELECT *, coalesce(error IS NULL AND content_type = 'application/octet-stream', false) AS accepted,
         sum(CASE WHEN attempt = 1 THEN 1 ELSE 0 END) OVER (
           PARTITION BY name ORDER BY started_at, attempt, attempt_id ROWS UNBOUNDED PRECEDING) AS try_no
  FROM attempts
)
