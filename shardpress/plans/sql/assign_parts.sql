WITH
-- include: framed
, ranked AS (
  SELECT shard_key, record_seq,
         row_number() OVER (PARTITION BY file_name ORDER BY record_seq) - 1 AS complete_seq
  FROM complete_records
)
SELECT shard_key, CAST(record_seq AS BIGINT) AS record_seq, CAST(complete_seq AS BIGINT) AS complete_seq,
       CAST(complete_seq // 1000000 AS BIGINT) AS part_no
FROM ranked
