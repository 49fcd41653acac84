WITH
-- include: listing
, requests AS (
  SELECT DISTINCT request_id, requested_at, priority,
         regexp_replace(name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS given FROM shard_requests
),
resolved AS (
  SELECT r.*, CASE WHEN given IS NULL OR given = '' THEN NULL ELSE coalesce(
           (SELECT min(m.name) FROM manifest m WHERE m.name = r.given),
           (SELECT min(m.name) FROM manifest m WHERE lower(m.name) = lower(r.given)),
           (SELECT min(m.name) FROM manifest m WHERE m.name = r.given || '.bz2')) END AS name
  FROM requests r
),
todo AS (
  SELECT * FROM resolved
  WHERE name IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM run_ledger l WHERE l.status = 'ok' AND l.shard_key = left(resolved.name, length(resolved.name) - 4))
),
per_name AS (
  SELECT name, min(priority) AS best_priority, min(requested_at) AS first_requested_at,
         count(DISTINCT request_id) AS n_requests
  FROM todo GROUP BY name
)
SELECT name, CAST(best_priority AS INTEGER) AS best_priority, timezone('UTC', first_requested_at) AS first_requested_at,
       CAST(n_requests AS BIGINT) AS n_requests,
       CAST(row_number() OVER (ORDER BY best_priority NULLS LAST, first_requested_at, name) - 1 AS BIGINT) AS queue_pos
FROM per_name
