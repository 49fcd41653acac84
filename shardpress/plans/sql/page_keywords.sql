WITH
-- include: framed
-- include: catalog
-- include: newest
, words AS (
  SELECT wiki, page_id, lower(unnest(regexp_extract_all(text, '[\p{L}\p{M}\p{Nd}]+'))) AS word FROM newest
),
held AS (SELECT wiki, page_id, word, count(*) AS n_in_page FROM words GROUP BY ALL),
spread AS (SELECT wiki, word, count(*) AS n_pages FROM held GROUP BY ALL),
sizes AS (SELECT wiki, count(*) AS n FROM newest GROUP BY wiki),
scored AS (
  SELECT h.*, s.n_pages, round(h.n_in_page * ln(z.n / s.n_pages), 6) AS score
  FROM held h JOIN spread s USING (wiki, word) JOIN sizes z USING (wiki)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY wiki, page_id ORDER BY score DESC, encode(word)) AS place FROM scored
)
SELECT wiki, page_id, CAST(place AS INTEGER) AS rank, word, score, n_in_page, n_pages FROM ranked WHERE place <= 10
