WITH
-- include: framed
-- include: catalog
, ranged AS (
  SELECT shard_key, record_seq, page_id,
         TRY_CAST(regexp_extract(shard_key, '^.*p([0-9]+)p([0-9]+)', 1) AS BIGINT) AS first_page,
         TRY_CAST(regexp_extract(shard_key, '^.*p([0-9]+)p([0-9]+)', 2) AS BIGINT) AS last_page
  FROM catalog
)
SELECT shard_key, CAST(record_seq AS BIGINT) AS record_seq, page_id, first_page, last_page
FROM ranged WHERE page_id IS NULL OR page_id < first_page OR page_id > last_page
