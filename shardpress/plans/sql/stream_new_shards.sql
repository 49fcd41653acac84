WITH
-- include: listing
SELECT name,
       timezone('UTC', arg_min(fetched_at, (fetched_at, url, -line_no))) AS first_seen,
       arg_min(url, (fetched_at, url, -line_no)) AS first_url,
       arg_min(struct_pack(v := size_bytes), (fetched_at, url, -line_no)).v AS size_bytes
FROM full_match GROUP BY name
