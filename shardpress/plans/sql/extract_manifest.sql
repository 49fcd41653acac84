WITH
-- include: listing
SELECT url, timezone('UTC', fetched_at) AS fetched_at, line_no, name, size_bytes FROM full_match
