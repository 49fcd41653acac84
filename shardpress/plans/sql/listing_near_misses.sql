WITH
-- include: listing
SELECT l.url, timezone('UTC', l.fetched_at) AS fetched_at, l.line_no, l.line,
       CASE WHEN regexp_matches(l.line, '<a href="([^"]*)"') THEN regexp_extract(l.line, '<a href="([^"]*)"', 1) END AS href
FROM listing l ANTI JOIN full_match f USING (url, fetched_at, line_no)
WHERE contains(l.line, '-pages-articles') AND contains(l.line, '.bz2"')
