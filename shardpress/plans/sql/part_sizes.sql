WITH
-- include: framed
-- include: parts
SELECT part_name, shard_key, CAST(n_records AS BIGINT) AS n_records, CAST(bytes AS BIGINT) AS bytes
FROM named
