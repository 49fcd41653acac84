WITH
-- include: framed
SELECT file_name, line_no, CAST(record_seq AS BIGINT) AS record_seq, line, is_start, is_end
FROM seqd WHERE in_record
