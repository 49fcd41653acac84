WITH
-- include: framed
SELECT shard_key, CAST(count(*) AS BIGINT) AS n_records,
       sha256(string_agg(record || chr(10), '' ORDER BY record_seq)) AS sha256
FROM complete_records GROUP BY shard_key
