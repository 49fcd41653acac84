WITH
-- include: tries
SELECT name, CAST(try_no AS INTEGER) AS try_no,
       timezone('UTC', min(started_at) FILTER (WHERE attempt = 1)) AS first_started_at,
       CAST(coalesce(arg_min(attempt, (started_at, attempt, attempt_id)) FILTER (WHERE accepted AND attempt BETWEEN 1 AND 3),
                     max(attempt) FILTER (WHERE attempt BETWEEN 1 AND 3)) AS INTEGER) AS attempts_made,
       count(*) FILTER (WHERE accepted AND attempt BETWEEN 1 AND 3) > 0 AS accepted
FROM numbered WHERE try_no > 0
GROUP BY name, try_no
