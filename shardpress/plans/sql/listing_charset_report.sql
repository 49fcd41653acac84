WITH
-- include: listing
SELECT coalesce(charset, '(none)') AS charset, status, CAST(count(*) AS BIGINT) AS n_responses,
       CAST(count(DISTINCT url) AS BIGINT) AS n_urls
FROM responses GROUP BY 1, 2
