WITH
-- include: framed
-- include: catalog
, newest AS (
  SELECT c.wiki, c.page_id, c.title, c.rev_id, octet_length(encode(r.record)) AS n_bytes
  FROM (SELECT *, row_number() OVER (PARTITION BY wiki, page_id
               ORDER BY rev_ts DESC NULLS LAST, rev_id DESC NULLS LAST, shard_key DESC, record_seq DESC) AS place
        FROM catalog WHERE page_id IS NOT NULL) c
  JOIN complete_records r USING (shard_key, record_seq)
  WHERE c.place = 1
),
placed AS (
  SELECT *, (row_number() OVER (PARTITION BY wiki ORDER BY page_id) - 1) // 1000000 AS part,
         (count(*) OVER (PARTITION BY wiki) - 1) // 1000000 AS last_part
  FROM newest
)
SELECT wiki, page_id, title, rev_id, CASE WHEN last_part = 0 THEN wiki ELSE wiki || '-part-' || lpad(CAST(part AS VARCHAR), 5, '0') END AS part_name,
       CAST(coalesce(sum(n_bytes + 1) OVER (PARTITION BY wiki, part ORDER BY page_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS byte_offset,
       CAST(n_bytes AS BIGINT) AS n_bytes
FROM placed
