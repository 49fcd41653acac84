SELECT DISTINCT attempt_id, name, attempt,
       coalesce(error IS NULL AND content_type = 'application/octet-stream', false) AS accepted,
       CASE WHEN error IS NULL AND content_type = 'application/octet-stream' THEN 'ok'
            WHEN error IS NOT NULL THEN 'error' ELSE 'content_type' END AS reason
FROM fetch_log
