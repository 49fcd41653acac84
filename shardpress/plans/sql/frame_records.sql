WITH
-- include: framed
SELECT file_name, shard_key, CAST(record_seq AS BIGINT) AS record_seq, record, complete FROM records
