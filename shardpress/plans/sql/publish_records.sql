WITH
-- include: framed
-- include: parts
SELECT shard_key, CAST(part_no AS BIGINT) AS part_no, part_name, CAST(n_records AS BIGINT) AS n_records
FROM named
