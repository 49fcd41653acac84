WITH
-- include: listing
, ranked AS (
  SELECT split_part(name, '-', 1) AS wiki, name, size_bytes,
         row_number() OVER (PARTITION BY split_part(name, '-', 1) ORDER BY size_bytes DESC, name) AS rank
  FROM manifest WHERE size_bytes IS NOT NULL
)
SELECT wiki, CAST(rank AS INTEGER) AS rank, name, size_bytes FROM ranked WHERE rank <= 3
