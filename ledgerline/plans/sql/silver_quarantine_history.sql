WITH different AS (SELECT *, count(*) AS copies FROM account_snapshot GROUP BY ALL),
state AS (SELECT acct_id, site_cd, snapshot_date AS d, count(*) AS n FROM different GROUP BY ALL),
day AS (SELECT DISTINCT snapshot_date AS d FROM account_snapshot),
-- Extracts that say whether the key is live: those where it has one row or none.
known AS (
  SELECT k.acct_id, k.site_cd, day.d, s.n IS NOT NULL AS live
  FROM (SELECT DISTINCT acct_id, site_cd FROM account_snapshot) k CROSS JOIN day LEFT JOIN state s
    ON s.d = day.d AND s.acct_id = k.acct_id AND s.site_cd IS NOT DISTINCT FROM k.site_cd
  WHERE coalesce(s.n, 1) = 1),
bad AS (
  SELECT s.acct_id, s.site_cd, s.d, coalesce(arg_max(k.live, k.d), false) AS live_before
  FROM state s LEFT JOIN known k ON k.acct_id = s.acct_id AND k.site_cd IS NOT DISTINCT FROM s.site_cd AND k.d < s.d
  WHERE s.n > 1 GROUP BY ALL)
SELECT r.*, b.live_before FROM different r JOIN bad b
  ON b.d = r.snapshot_date AND b.acct_id = r.acct_id AND b.site_cd IS NOT DISTINCT FROM r.site_cd
