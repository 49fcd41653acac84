WITH
-- include: framed
-- include: catalog
, brought AS (
  SELECT DISTINCT l.run_id, c.wiki, c.page_id, c.rev_id, c.rev_ts
  FROM run_ledger l JOIN catalog c ON c.shard_key || '.bz2' = l.name
  WHERE l.status = 'ok' AND c.page_id IS NOT NULL
),
standing AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, wiki, page_id
                               ORDER BY rev_ts DESC NULLS LAST, rev_id DESC NULLS LAST) AS place
  FROM (SELECT r.run_id, b.wiki, b.page_id, b.rev_id, b.rev_ts
        FROM (SELECT DISTINCT run_id FROM brought) r JOIN brought b ON b.run_id <= r.run_id)
),
changes AS (
  SELECT *, lag(run_id) OVER pages IS NULL AS is_new, lag(rev_id) OVER pages AS old_rev_id, lag(rev_ts) OVER pages AS old_rev_ts
  FROM standing WHERE place = 1
  WINDOW pages AS (PARTITION BY wiki, page_id ORDER BY run_id)
)
SELECT run_id, wiki, page_id, CASE WHEN is_new THEN 'new' ELSE 'updated' END AS change, rev_id, rev_ts, old_rev_id
FROM changes WHERE is_new OR rev_id IS DISTINCT FROM old_rev_id OR rev_ts IS DISTINCT FROM old_rev_ts
