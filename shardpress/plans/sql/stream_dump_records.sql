WITH
-- include: framed
SELECT file_name, shard_key, record FROM complete_records
