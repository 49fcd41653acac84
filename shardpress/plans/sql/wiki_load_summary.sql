WITH
-- include: listing
, states AS (
  SELECT m.name, m.size_bytes, split_part(m.name, '-', 1) AS wiki,
         CASE WHEN EXISTS (SELECT 1 FROM run_ledger r WHERE r.shard_key = m.shard_key AND r.status = 'ok') THEN 'loaded'
              WHEN EXISTS (SELECT 1 FROM run_ledger r WHERE r.shard_key = m.shard_key) THEN 'failed'
              ELSE 'pending' END AS state
  FROM manifest m
)
SELECT wiki, CAST(count(*) AS BIGINT) AS n_listed,
       CAST(count(*) FILTER (WHERE state = 'loaded') AS BIGINT) AS n_loaded,
       CAST(count(*) FILTER (WHERE state = 'failed') AS BIGINT) AS n_failed,
       CAST(count(*) FILTER (WHERE state = 'pending') AS BIGINT) AS n_pending,
       CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS listed_bytes,
       CAST(coalesce(sum(size_bytes) FILTER (WHERE state = 'loaded'), 0) AS BIGINT) AS loaded_bytes
FROM states GROUP BY wiki
