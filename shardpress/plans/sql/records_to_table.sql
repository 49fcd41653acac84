WITH
-- include: framed
SELECT shard_key, CAST(record_seq AS BIGINT) AS record_seq, record FROM complete_records
