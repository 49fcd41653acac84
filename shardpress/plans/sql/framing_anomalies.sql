WITH
-- include: framed
, last_marker AS (
  SELECT file_name, arg_max(marker, line_no) FILTER (WHERE marker IS NOT NULL) AS final_marker
  FROM marked GROUP BY file_name
)
SELECT s.file_name,
       CAST(count(*) FILTER (WHERE s.marker = 1 AND s.open_before) AS BIGINT) AS nested_starts,
       CAST(count(*) FILTER (WHERE s.marker = 2 AND NOT s.open_before) AS BIGINT) AS stray_ends,
       CAST(count(*) FILTER (WHERE s.marker IS NULL AND regexp_replace(s.line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') IN ('<page>', '</page>')) AS BIGINT) AS near_markers,
       CAST(max(CASE WHEN l.final_marker = 1 THEN 1 ELSE 0 END) AS BIGINT) AS unclosed,
       CAST(count(*) FILTER (WHERE s.had_cr) AS BIGINT) AS crlf_lines
FROM state s JOIN last_marker l USING (file_name)
GROUP BY s.file_name
