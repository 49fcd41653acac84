WITH
-- include: latest_ok
SELECT shard_key, n_parts, list(CAST(part_no AS BIGINT) ORDER BY part_no) AS missing
FROM expected_names e
WHERE NOT EXISTS (SELECT 1 FROM direct d WHERE d.file_name = e.expected_name)
GROUP BY shard_key, n_parts
