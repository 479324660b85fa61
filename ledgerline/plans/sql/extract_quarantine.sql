-- Rows of keys with two or more distinct rows in one extract.
WITH d AS (SELECT acct_id, site_cd, snapshot_date, count(*) AS n FROM (SELECT DISTINCT * FROM account_snapshot) GROUP BY ALL)
SELECT s.* FROM account_snapshot s
SEMI JOIN d ON s.acct_id = d.acct_id AND s.site_cd IS NOT DISTINCT FROM d.site_cd AND s.snapshot_date = d.snapshot_date AND d.n > 1
