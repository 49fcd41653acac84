WITH
-- include: framed
SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS BIGINT) AS line_no, line
FROM clean
