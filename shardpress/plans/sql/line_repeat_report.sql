WITH per_position AS (
  SELECT file_name, line_no, count(*) AS n, count(DISTINCT line) AS n_distinct
  FROM dump_lines GROUP BY file_name, line_no
)
SELECT file_name, CAST(sum(n) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_positions,
       CAST(sum(n) - count(*) AS BIGINT) AS n_repeats,
       CAST(count(*) FILTER (WHERE n_distinct > 1) AS BIGINT) AS n_conflicts,
       CAST(max(line_no) AS BIGINT) AS max_line_no
FROM per_position GROUP BY file_name
