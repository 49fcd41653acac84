WITH
-- include: framed
, firsts AS (
  SELECT file_name, arg_min(line, line_no) FILTER (WHERE contains(line, '<dbname>')) AS db_line
  FROM clean GROUP BY file_name
),
parsed AS (
  SELECT file_name, split_part(file_name, '-', 1) AS expected,
         CASE WHEN regexp_matches(db_line, '<dbname>(.*?)</dbname>') THEN regexp_extract(db_line, '<dbname>(.*?)</dbname>', 1) END AS dbname
  FROM firsts
)
SELECT file_name, expected, dbname, coalesce(dbname = expected, false) AS ok FROM parsed
