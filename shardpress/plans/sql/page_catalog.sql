WITH
-- include: framed
-- include: catalog
SELECT shard_key, CAST(record_seq AS BIGINT) AS record_seq, wiki, page_id, title, ns, is_redirect, rev_id, rev_ts, text_bytes
FROM catalog
