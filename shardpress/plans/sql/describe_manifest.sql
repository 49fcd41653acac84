WITH
-- include: listing
SELECT m.name, m.shard_key, CAST(m.size_bytes // 1048576 AS BIGINT) AS size_mib
FROM manifest m
WHERE NOT EXISTS (SELECT 1 FROM run_ledger r WHERE r.shard_key = m.shard_key AND r.status = 'ok')
