WITH
-- include: framed
, ranked AS (
  SELECT shard_key, record,
         row_number() OVER (PARTITION BY file_name ORDER BY record_seq) - 1 AS complete_seq
  FROM complete_records
),
counted AS (
  SELECT *, complete_seq // 1000000 AS part_no,
         max(complete_seq // 1000000) OVER (PARTITION BY shard_key) + 1 AS n_parts
  FROM ranked
)
SELECT shard_key,
       CASE WHEN n_parts = 1 THEN shard_key ELSE shard_key || '-part-' || lpad(CAST(part_no AS VARCHAR), 5, '0') END AS part_name,
       CAST(complete_seq - part_no * 1000000 AS BIGINT) AS line_in_part, record
FROM counted
