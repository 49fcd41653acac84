WITH
-- include: listing
, attempts AS (SELECT DISTINCT * FROM fetch_log)
SELECT a.attempt_id, a.name, a.bytes, m.size_bytes AS listed_size,
       CASE WHEN a.bytes IS NULL OR m.size_bytes IS NULL THEN 'unknown'
            WHEN a.bytes = m.size_bytes THEN 'match' ELSE 'mismatch' END AS verdict
FROM attempts a LEFT JOIN manifest m USING (name)
WHERE a.error IS NULL AND a.content_type = 'application/octet-stream'
