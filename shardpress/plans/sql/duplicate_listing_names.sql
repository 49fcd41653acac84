WITH
-- include: listing
SELECT url, timezone('UTC', fetched_at) AS fetched_at, name, CAST(count(*) AS BIGINT) AS n_lines,
       list(size_bytes ORDER BY line_no) AS sizes
FROM full_match GROUP BY url, fetched_at, name HAVING count(*) >= 2
