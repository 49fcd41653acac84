WITH
-- include: framed
, firsts AS (
  SELECT file_name, count(*) AS n_lines,
         arg_min(line, line_no) FILTER (WHERE regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> '') AS first_line
  FROM clean GROUP BY file_name
)
SELECT file_name, CAST(n_lines AS BIGINT) AS n_lines, first_line
FROM firsts
WHERE first_line IS NULL OR NOT starts_with(regexp_replace(first_line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '<mediawiki')
