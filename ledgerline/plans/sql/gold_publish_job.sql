-- Live keys after replaying all extracts: the last extract without a conflict holds one row.
WITH d AS (SELECT DISTINCT * FROM account_snapshot),
ks AS (SELECT acct_id, site_cd, snapshot_date, count(*) AS n FROM d GROUP BY ALL),
dates AS (SELECT DISTINCT snapshot_date FROM account_snapshot),
keys AS (SELECT DISTINCT acct_id, site_cd FROM account_snapshot),
grid AS (
  SELECT k.acct_id, k.site_cd, dt.snapshot_date, coalesce(ks.n, 0) AS n
  FROM keys k CROSS JOIN dates dt
  LEFT JOIN ks ON ks.acct_id = k.acct_id AND ks.site_cd IS NOT DISTINCT FROM k.site_cd AND ks.snapshot_date = dt.snapshot_date
),
sel AS (SELECT acct_id, site_cd, max(snapshot_date) AS sd FROM grid WHERE n < 2 GROUP BY ALL),
live AS (SELECT g.acct_id, g.site_cd, g.snapshot_date FROM grid g JOIN sel
           ON g.acct_id = sel.acct_id AND g.site_cd IS NOT DISTINCT FROM sel.site_cd AND g.snapshot_date = sel.sd
         WHERE g.n = 1)
SELECT d.acct_id, d.site_cd, d.acct_name, d.tier, d.balance, d.status, d.opened_on, d.tags, d.contact, d.row_update_stp
FROM d JOIN live ON d.acct_id = live.acct_id AND d.site_cd IS NOT DISTINCT FROM live.site_cd AND d.snapshot_date = live.snapshot_date
