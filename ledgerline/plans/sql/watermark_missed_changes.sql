-- Changed rows whose update time lags the previous extract's newest update time.
WITH d AS (SELECT DISTINCT * FROM account_snapshot),
dates AS (SELECT d AS cur, lag(d) OVER (ORDER BY d) AS prev FROM (SELECT DISTINCT snapshot_date AS d FROM account_snapshot)),
pairs AS (SELECT * FROM dates WHERE prev IS NOT NULL),
cur AS (SELECT p.cur AS cmp, d.* EXCLUDE (snapshot_date) FROM d JOIN pairs p ON d.snapshot_date = p.cur),
prv AS (SELECT p.cur AS cmp, d.* EXCLUDE (snapshot_date) FROM d JOIN pairs p ON d.snapshot_date = p.prev),
cur_only AS (SELECT * FROM cur EXCEPT SELECT * FROM prv),
wm AS (SELECT p.cur AS cmp, max(s.row_update_stp) AS w FROM account_snapshot s JOIN pairs p ON s.snapshot_date = p.prev GROUP BY 1)
SELECT c.cmp AS snapshot_date, c.acct_id, c.site_cd, c.row_update_stp, wm.w AS watermark
FROM cur_only c JOIN wm USING (cmp)
WHERE c.row_update_stp IS NULL OR c.row_update_stp < wm.w
