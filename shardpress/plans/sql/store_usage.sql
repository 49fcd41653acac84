SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS dir, CAST(count(*) AS BIGINT) AS n_files,
       CAST(sum(length) AS BIGINT) AS bytes
FROM store_files GROUP BY ROLLUP (1)
