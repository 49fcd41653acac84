WITH attempts AS (SELECT DISTINCT * FROM fetch_log),
timed AS (
  SELECT *, epoch_us(logged_at) - (epoch_us(started_at) + elapsed_ms * 1000) AS late_us FROM attempts
)
SELECT attempt_id, name, timezone('UTC', started_at) AS started_at, timezone('UTC', logged_at) AS logged_at,
       CAST(floor(late_us / 1000000) AS BIGINT) AS delay_s
FROM timed WHERE late_us > CAST(3600000000 AS BIGINT)
