WITH
-- include: framed
-- include: catalog
SELECT wiki, page_id, CAST(count(*) AS BIGINT) AS n_records, list_sort(list_distinct(list(shard_key))) AS shard_keys
FROM catalog WHERE page_id IS NOT NULL
GROUP BY wiki, page_id HAVING count(*) >= 2
