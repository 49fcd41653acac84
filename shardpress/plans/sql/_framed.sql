distinct_lines AS (
  SELECT file_name, line_no, any_value(line) AS raw_line
  FROM dump_lines
  WHERE file_name IS NOT NULL AND line_no IS NOT NULL AND line IS NOT NULL
  GROUP BY file_name, line_no
),
clean AS (
  SELECT file_name, line_no,
         CASE WHEN suffix(raw_line, chr(13)) THEN left(raw_line, length(raw_line) - 1) ELSE raw_line END AS line,
         suffix(raw_line, chr(13)) AS had_cr
  FROM distinct_lines
),
marked AS (
  SELECT *, CASE WHEN line = '  <page>' THEN 1 WHEN line = '  </page>' THEN 2 END AS marker
  FROM clean
),
state AS (
  SELECT *, coalesce(last_value(marker IGNORE NULLS) OVER (
              PARTITION BY file_name ORDER BY line_no
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 1, false) AS open_before
  FROM marked
),
tagged AS (
  SELECT *,
         coalesce(marker = 1, false) AND NOT open_before AS is_start,
         open_before OR coalesce(marker = 1, false) AS in_record,
         coalesce(marker = 2, false) AND open_before AS is_end
  FROM state
),
seqd AS (
  SELECT *, sum(CASE WHEN is_start THEN 1 ELSE 0 END) OVER (
              PARTITION BY file_name ORDER BY line_no ROWS UNBOUNDED PRECEDING) - 1 AS record_seq
  FROM tagged
),
records AS (
  SELECT file_name, left(file_name, length(file_name) - 4) AS shard_key, record_seq,
         string_agg(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ' ' ORDER BY line_no) AS record,
         bool_or(is_end) AS complete,
         count(*) AS n_lines
  FROM seqd WHERE in_record
  GROUP BY file_name, record_seq
),
complete_records AS (
  SELECT * FROM records WHERE complete
)
