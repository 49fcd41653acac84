WITH
-- include: tries
SELECT name, CAST(count(*) FILTER (WHERE attempt = 1) AS BIGINT) AS n_tries, CAST(count(*) AS BIGINT) AS n_attempts,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes, CAST(coalesce(sum(elapsed_ms), 0) AS BIGINT) AS total_elapsed_ms,
       bool_or(accepted) AS ever_accepted,
       timezone('UTC', max(started_at) FILTER (WHERE accepted)) AS last_accepted_at
FROM numbered GROUP BY name
