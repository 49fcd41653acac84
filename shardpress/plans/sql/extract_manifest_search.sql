WITH
-- include: listing
SELECT url, timezone('UTC', fetched_at) AS fetched_at, line_no,
       regexp_extract(line, '(?s)<a href="([a-z]+wiki-latest-pages-articles[0-9]+.xml-[0-9p]+.bz2)".*</a>.* (\d+)', 1) AS name,
       TRY_CAST(regexp_extract(line, '(?s)<a href="([a-z]+wiki-latest-pages-articles[0-9]+.xml-[0-9p]+.bz2)".*</a>.* (\d+)', 2) AS BIGINT) AS size_bytes
FROM listing
WHERE regexp_matches(line, '(?s)<a href="([a-z]+wiki-latest-pages-articles[0-9]+.xml-[0-9p]+.bz2)".*</a>.* (\d+)')
