, catalog AS (
  SELECT shard_key, record_seq, split_part(shard_key, '-', 1) AS wiki,
         CASE WHEN regexp_matches(regexp_extract(record, '<id>(.*?)</id>', 1), '^[0-9]+$') AND regexp_matches(record, '<id>(.*?)</id>')
              THEN TRY_CAST(regexp_extract(record, '<id>(.*?)</id>', 1) AS BIGINT) END AS page_id,
         CASE WHEN regexp_matches(record, '<title>(.*?)</title>')
              THEN replace(replace(replace(replace(replace(regexp_extract(record, '<title>(.*?)</title>', 1),
                   '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&') END AS title,
         CASE WHEN regexp_matches(regexp_extract(record, '<ns>(.*?)</ns>', 1), '^[0-9]+$') AND regexp_matches(record, '<ns>(.*?)</ns>')
              THEN TRY_CAST(regexp_extract(record, '<ns>(.*?)</ns>', 1) AS INTEGER) END AS ns,
         contains(record, '<redirect ') AS is_redirect,
         CASE WHEN regexp_matches(regexp_extract(record, '<revision>.*?<id>(.*?)</id>', 1), '^[0-9]+$') AND regexp_matches(record, '<revision>.*?<id>(.*?)</id>')
              THEN TRY_CAST(regexp_extract(record, '<revision>.*?<id>(.*?)</id>', 1) AS BIGINT) END AS rev_id,
         timezone('UTC', TRY_CAST(regexp_extract(record, '<timestamp>(.*?)</timestamp>', 1) AS TIMESTAMPTZ)) AS rev_ts,
         CASE WHEN regexp_matches(regexp_extract(record, '<text\s[^>]*?\bbytes="([^"]*)"', 1), '^[0-9]+$')
              THEN TRY_CAST(regexp_extract(record, '<text\s[^>]*?\bbytes="([^"]*)"', 1) AS BIGINT) END AS text_bytes
  FROM complete_records
)
