WITH
-- include: framed
-- include: catalog
, ordered AS (
  SELECT *, row_number() OVER (PARTITION BY wiki, page_id
             ORDER BY rev_ts DESC NULLS LAST, rev_id DESC NULLS LAST, shard_key DESC, record_seq DESC) AS rn,
         count(*) OVER (PARTITION BY wiki, page_id) AS n_copies
  FROM catalog WHERE page_id IS NOT NULL
)
SELECT wiki, page_id, shard_key, CAST(record_seq AS BIGINT) AS record_seq, rev_id, rev_ts, title, CAST(n_copies AS BIGINT) AS n_copies
FROM ordered WHERE rn = 1
