WITH
-- include: framed
, files AS (SELECT DISTINCT file_name FROM dump_lines)
SELECT f.file_name, left(f.file_name, length(f.file_name) - 4) AS shard_key,
       CAST(coalesce(sum(CASE WHEN r.complete THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_complete,
       CAST(coalesce(sum(CASE WHEN NOT r.complete THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_incomplete,
       CAST(ceil(coalesce(sum(CASE WHEN r.complete THEN 1 ELSE 0 END), 0) / 1000000.0) AS BIGINT) AS n_parts
FROM files f LEFT JOIN records r USING (file_name)
GROUP BY f.file_name
