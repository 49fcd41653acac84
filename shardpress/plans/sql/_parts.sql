, ranked AS (
  SELECT shard_key, record,
         (row_number() OVER (PARTITION BY file_name ORDER BY record_seq) - 1) // 1000000 AS part_no
  FROM complete_records
),
parts AS (
  SELECT shard_key, part_no, count(*) AS n_records, sum(octet_length(encode(record)) + 1) AS bytes
  FROM ranked GROUP BY shard_key, part_no
),
named AS (
  SELECT *, count(*) OVER (PARTITION BY shard_key) AS n_parts,
         CASE WHEN count(*) OVER (PARTITION BY shard_key) = 1 THEN shard_key
              ELSE shard_key || '-part-' || lpad(CAST(part_no AS VARCHAR), 5, '0') END AS part_name
  FROM parts
)
