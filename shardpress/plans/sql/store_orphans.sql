WITH
-- include: listing
, known AS (SELECT shard_key FROM manifest UNION SELECT shard_key FROM run_ledger)
SELECT path, file_name, length FROM store_files
WHERE path = '/data/dumps/store/' || file_name
  AND regexp_replace(file_name, '-part-[0-9]{5}$', '') NOT IN (SELECT shard_key FROM known WHERE shard_key IS NOT NULL)
