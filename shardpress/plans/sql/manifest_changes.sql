WITH
-- include: listing
, steps AS (
  SELECT url, fetched_at, lag(fetched_at) OVER (PARTITION BY url ORDER BY fetched_at) AS prev_fetched_at
  FROM (SELECT DISTINCT url, fetched_at FROM index_pages WHERE status = 200)
),
sets AS (
  SELECT url, fetched_at, name, arg_max(struct_pack(v := size_bytes), line_no).v AS size_bytes
  FROM full_match GROUP BY url, fetched_at, name
),
new_side AS (
  SELECT s.url, s.fetched_at, s.prev_fetched_at, e.name, e.size_bytes AS new_size
  FROM steps s JOIN sets e ON e.url = s.url AND e.fetched_at = s.fetched_at
  WHERE s.prev_fetched_at IS NOT NULL
),
old_side AS (
  SELECT s.url, s.fetched_at, s.prev_fetched_at, e.name, e.size_bytes AS old_size
  FROM steps s JOIN sets e ON e.url = s.url AND e.fetched_at = s.prev_fetched_at
  WHERE s.prev_fetched_at IS NOT NULL
),
both_sides AS (
  SELECT coalesce(n.url, o.url) AS url, coalesce(n.fetched_at, o.fetched_at) AS fetched_at,
         coalesce(n.prev_fetched_at, o.prev_fetched_at) AS prev_fetched_at, coalesce(n.name, o.name) AS name,
         n.name IS NOT NULL AS in_new, o.name IS NOT NULL AS in_old, o.old_size, n.new_size
  FROM new_side n FULL OUTER JOIN old_side o
    ON n.url = o.url AND n.fetched_at = o.fetched_at AND n.name = o.name
)
SELECT url, timezone('UTC', fetched_at) AS fetched_at, timezone('UTC', prev_fetched_at) AS prev_fetched_at, name,
       CASE WHEN in_new AND NOT in_old THEN 'added' WHEN in_old AND NOT in_new THEN 'removed' ELSE 'resized' END AS change,
       old_size, new_size
FROM both_sides
WHERE (in_new AND NOT in_old) OR (in_old AND NOT in_new) OR old_size IS DISTINCT FROM new_size
