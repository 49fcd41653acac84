WITH attempts AS (SELECT DISTINCT * FROM fetch_log)
SELECT CASE WHEN error IS NOT NULL THEN split_part(error, ':', 1)
            ELSE 'content_type:' || coalesce(content_type, 'null') END AS cause,
       mirror_id, CAST(count(*) AS BIGINT) AS n_attempts, CAST(count(DISTINCT name) AS BIGINT) AS n_names,
       timezone('UTC', min(started_at)) AS first_at, timezone('UTC', max(started_at)) AS last_at
FROM attempts
WHERE NOT coalesce(error IS NULL AND content_type = 'application/octet-stream', false)
GROUP BY 1, 2
