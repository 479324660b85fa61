WITH keyed AS (
  SELECT acct_id, site_cd, snapshot_date AS d, min(r) AS r, count(DISTINCT r) AS n
  FROM (SELECT acct_id, site_cd, snapshot_date, row(acct_name, tier, balance, status, opened_on, tags, contact, row_update_stp) AS r FROM account_snapshot)
  GROUP BY ALL),
days AS (SELECT DISTINCT snapshot_date AS d FROM account_snapshot),
grid AS (SELECT k.acct_id, k.site_cd, days.d FROM (SELECT DISTINCT acct_id, site_cd FROM account_snapshot) k, days),
-- An extract in which a key conflicts says nothing about it.
known AS (
  SELECT g.*, s.r, s.n IS NOT NULL AS present
  FROM grid g LEFT JOIN keyed s ON g.d = s.d AND g.acct_id IS NOT DISTINCT FROM s.acct_id AND g.site_cd IS NOT DISTINCT FROM s.site_cd
  WHERE coalesce(s.n, 1) = 1),
moved AS (
  SELECT *, present AND NOT (coalesce(lag(present) OVER w, false) AND lag(r) OVER w IS NOT DISTINCT FROM r) AS published
  FROM known WINDOW w AS (PARTITION BY acct_id, site_cd ORDER BY d)),
last AS (
  SELECT acct_id, site_cd, max(d) AS d, max(d) FILTER (published) AS p, arg_max(present, d) AS present FROM moved GROUP BY ALL)
SELECT DISTINCT s.* EXCLUDE (snapshot_date), timezone('UTC', l.p + INTERVAL 3 HOUR) AS published_at
FROM last l JOIN account_snapshot s
  ON s.snapshot_date = l.d AND s.acct_id IS NOT DISTINCT FROM l.acct_id AND s.site_cd IS NOT DISTINCT FROM l.site_cd
WHERE l.present
