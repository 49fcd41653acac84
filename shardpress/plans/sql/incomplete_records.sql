WITH
-- include: framed
SELECT file_name, CAST(record_seq AS BIGINT) AS record_seq, CAST(n_lines AS BIGINT) AS n_lines, record
FROM records WHERE NOT complete
