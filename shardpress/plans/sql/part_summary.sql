WITH
-- include: framed
-- include: parts
SELECT shard_key, CAST(part_no AS BIGINT) AS part_no, CAST(n_records AS BIGINT) AS n_records,
       CAST(n_parts AS BIGINT) AS n_parts, part_name
FROM named
