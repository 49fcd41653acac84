WITH
-- include: listing
, done AS (
  SELECT DISTINCT regexp_replace(file_name, '-part-[0-9]{5}$', '') AS shard_key
  FROM store_files WHERE path = '/data/dumps/store/' || file_name
)
SELECT m.name, m.shard_key, m.size_bytes FROM manifest m ANTI JOIN done USING (shard_key)
