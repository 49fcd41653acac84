WITH
-- include: listing
, listed AS (
  SELECT name, arg_max(struct_pack(v := size_bytes), (fetched_at, line_no, url)).v AS size_bytes,
         arg_max(url, (fetched_at, line_no, url)) AS url, max(fetched_at) AS fetched_at
  FROM full_match GROUP BY name
),
latest AS (SELECT url, max(fetched_at) AS latest FROM index_pages WHERE status = 200 GROUP BY url),
current_names AS (
  SELECT name, size_bytes, coalesce(fetched_at = latest, false) AS still_listed FROM listed LEFT JOIN latest USING (url)
),
loaded AS (SELECT DISTINCT name FROM run_ledger WHERE status = 'ok'),
fetched AS (
  SELECT name, arg_max(struct_pack(v := bytes), (started_at, attempt_id)).v AS fetched_bytes
  FROM fetch_log WHERE error IS NULL AND content_type = 'application/octet-stream' GROUP BY name
),
plan AS (
  SELECT coalesce(c.name, l.name) AS name, c.size_bytes AS listed_size, f.fetched_bytes,
         CASE WHEN NOT coalesce(c.still_listed, false) THEN 'retire' WHEN l.name IS NULL THEN 'load'
              WHEN c.size_bytes <> f.fetched_bytes THEN 'reload' ELSE 'keep' END AS action
  FROM current_names c FULL JOIN loaded l ON l.name = c.name
  LEFT JOIN fetched f ON f.name = coalesce(c.name, l.name)
  WHERE coalesce(c.still_listed, false) OR l.name IS NOT NULL
),
-- include: framed
, dumps AS (SELECT DISTINCT file_name AS name FROM dump_lines WHERE starts_with(line, '<mediawiki')),
counts AS (SELECT file_name AS name, count(*) AS n FROM complete_records GROUP BY file_name)
SELECT p.name, p.action, p.listed_size, p.fetched_bytes,
       CASE WHEN p.action IN ('load', 'reload') AND d.name IS NOT NULL THEN coalesce(c.n, 0) END AS n_records
FROM plan p LEFT JOIN dumps d USING (name) LEFT JOIN counts c USING (name)
