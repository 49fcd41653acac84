WITH RECURSIVE
-- include: framed
-- include: catalog
-- include: newest
, pages AS (
  SELECT wiki, page_id, title,
         CASE WHEN contains(record, '<redirect title="') THEN
           replace(replace(replace(replace(replace(regexp_extract(record, '(?s)<redirect title="([^"]*)"', 1),
                   '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&') END AS target
  FROM newest
),
titles AS (SELECT wiki, title, min(page_id) AS page_id FROM pages GROUP BY wiki, title),
steps AS (
  SELECT p.wiki, p.page_id, n.page_id AS next_id FROM pages p
  LEFT JOIN titles n ON n.wiki = p.wiki AND n.title = p.target WHERE p.target IS NOT NULL
),
walks AS (
  SELECT wiki, page_id, next_id AS at, 1 AS n_hops FROM steps
  UNION ALL
  SELECT w.wiki, w.page_id, s.next_id, w.n_hops + 1
  FROM walks w JOIN steps s ON s.wiki = w.wiki AND s.page_id = w.at
  WHERE w.n_hops <= (SELECT count(*) FROM steps)
),
ends AS (
  SELECT w.wiki, w.page_id, w.n_hops, p.page_id AS final_id, p.title AS final_title, w.at IS NULL AS is_missing
  FROM walks w LEFT JOIN pages p ON p.wiki = w.wiki AND p.page_id = w.at
  WHERE w.at IS NULL OR p.target IS NULL
)
SELECT p.wiki, p.page_id, p.title, p.target,
       CASE WHEN e.page_id IS NULL THEN 'loop' WHEN e.is_missing THEN 'missing' ELSE 'article' END AS status,
       e.final_id AS final_page_id, e.final_title, CASE WHEN e.final_id IS NOT NULL THEN CAST(e.n_hops AS BIGINT) END AS n_hops
FROM pages p LEFT JOIN ends e USING (wiki, page_id)
WHERE p.target IS NOT NULL
