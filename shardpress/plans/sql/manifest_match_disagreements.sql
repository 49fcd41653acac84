WITH
-- include: listing
, search AS (
  SELECT url, fetched_at, line_no,
         regexp_extract(line, '(?s)<a href="([a-z]+wiki-latest-pages-articles[0-9]+.xml-[0-9p]+.bz2)".*</a>.* (\d+)', 1) AS search_name,
         TRY_CAST(regexp_extract(line, '(?s)<a href="([a-z]+wiki-latest-pages-articles[0-9]+.xml-[0-9p]+.bz2)".*</a>.* (\d+)', 2) AS BIGINT) AS search_size
  FROM listing
  WHERE regexp_matches(line, '(?s)<a href="([a-z]+wiki-latest-pages-articles[0-9]+.xml-[0-9p]+.bz2)".*</a>.* (\d+)')
)
SELECT l.url, timezone('UTC', l.fetched_at) AS fetched_at, l.line_no, l.line,
       f.name AS full_name, f.size_bytes AS full_size, s.search_name, s.search_size
FROM listing l
LEFT JOIN full_match f ON f.url = l.url AND f.fetched_at = l.fetched_at AND f.line_no = l.line_no
LEFT JOIN search s ON s.url = l.url AND s.fetched_at = l.fetched_at AND s.line_no = l.line_no
WHERE (f.name IS NOT NULL OR s.search_name IS NOT NULL)
  AND (f.name IS DISTINCT FROM s.search_name OR f.size_bytes IS DISTINCT FROM s.search_size)
