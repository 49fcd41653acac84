WITH
-- include: listing
, pending AS (
  SELECT m.* FROM manifest m
  WHERE NOT EXISTS (SELECT 1 FROM run_ledger r WHERE r.shard_key = m.shard_key AND r.status = 'ok')
),
ordered AS (
  SELECT name, row_number() OVER (ORDER BY url, fetched_at, line_no, name) - 1 AS position,
         count(*) OVER () AS n
  FROM pending
)
SELECT name, CAST(position AS BIGINT) AS position, CAST(((position + 1) * 4 - 1) // n AS INTEGER) AS bucket
FROM ordered
