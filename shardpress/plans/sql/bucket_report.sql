WITH
-- include: listing
, pending AS (
  SELECT m.* FROM manifest m
  WHERE NOT EXISTS (SELECT 1 FROM run_ledger r WHERE r.shard_key = m.shard_key AND r.status = 'ok')
),
ordered AS (
  SELECT name, size_bytes, row_number() OVER (ORDER BY url, fetched_at, line_no, name) - 1 AS position,
         count(*) OVER () AS n
  FROM pending
),
assigned AS (
  SELECT *, ((position + 1) * 4 - 1) // n AS bucket FROM ordered
),
buckets AS (SELECT unnest(range(4)) AS bucket)
SELECT CAST(b.bucket AS INTEGER) AS bucket, CAST(count(a.name) AS BIGINT) AS n_shards,
       coalesce(list(a.name ORDER BY a.position) FILTER (WHERE a.name IS NOT NULL), []) AS names,
       CAST(coalesce(sum(a.size_bytes), 0) AS BIGINT) AS total_bytes
FROM buckets b LEFT JOIN assigned a ON a.bucket = b.bucket
GROUP BY b.bucket
