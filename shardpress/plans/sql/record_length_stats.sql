WITH
-- include: framed
SELECT shard_key, CAST(count(*) AS BIGINT) AS n_records,
       CAST(min(length(record)) AS BIGINT) AS min_chars, CAST(max(length(record)) AS BIGINT) AS max_chars,
       avg(length(record)) AS mean_chars,
       CAST(sum(octet_length(encode(record)) + 1) AS BIGINT) AS total_bytes
FROM complete_records GROUP BY shard_key
