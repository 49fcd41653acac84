, newest AS (
  SELECT c.wiki, c.page_id, c.title, r.record,
         replace(replace(replace(replace(replace(regexp_extract(r.record, '(?s)<text\b[^>]*>(.*?)</text>', 1),
                 '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&') AS text
  FROM (SELECT *, row_number() OVER (PARTITION BY wiki, page_id
               ORDER BY rev_ts DESC NULLS LAST, rev_id DESC NULLS LAST, shard_key DESC, record_seq DESC) AS place
        FROM catalog WHERE page_id IS NOT NULL) c
  JOIN complete_records r USING (shard_key, record_seq)
  WHERE c.place = 1
)
