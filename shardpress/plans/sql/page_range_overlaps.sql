WITH
-- include: listing
, ranges AS (
  SELECT split_part(name, '-', 1) AS wiki, name,
         TRY_CAST(regexp_extract(name, '^.*p([0-9]+)p([0-9]+)\.bz2$', 1) AS BIGINT) AS first_page,
         TRY_CAST(regexp_extract(name, '^.*p([0-9]+)p([0-9]+)\.bz2$', 2) AS BIGINT) AS last_page
  FROM manifest
)
SELECT a.wiki, a.name AS name_a, b.name AS name_b,
       greatest(a.first_page, b.first_page) AS overlap_first, least(a.last_page, b.last_page) AS overlap_last
FROM ranges a JOIN ranges b ON a.wiki = b.wiki AND a.name < b.name
WHERE a.first_page <= b.last_page AND b.first_page <= a.last_page
