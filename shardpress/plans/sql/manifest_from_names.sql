WITH named AS (
  SELECT regexp_replace(name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name, requested_at, request_id FROM shard_requests
),
firsts AS (
  SELECT name, min((requested_at, request_id)) AS first FROM named WHERE name IS NOT NULL AND name <> '' GROUP BY name
)
SELECT name, CAST(row_number() OVER (ORDER BY first, name) - 1 AS BIGINT) AS ordinal, CAST(NULL AS BIGINT) AS size_bytes,
       regexp_full_match(name, '[a-z]+wiki-latest-pages-articles[0-9]+\.xml-[0-9p]+\.bz2') AND NOT contains(name, '/') AND NOT contains(name, '..') AS valid
FROM firsts
