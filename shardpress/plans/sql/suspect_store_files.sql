SELECT path, length, CASE WHEN length = 0 THEN 'empty' ELSE 'compressed_copy' END AS reason
FROM store_files
WHERE path = '/data/dumps/store/' || file_name AND NOT regexp_matches(file_name, '^[._]')
  AND (length = 0 OR suffix(file_name, '.bz2'))
