-- Type 1 upsert of one extract's distinct rows with the next extract's single-row keys.
WITH t AS (SELECT DISTINCT * FROM account_snapshot WHERE snapshot_date = DATE '2026-05-31'),
b AS (SELECT DISTINCT * FROM account_snapshot WHERE snapshot_date = DATE '2026-06-30'),
bk AS (SELECT acct_id, site_cd FROM b GROUP BY ALL HAVING count(*) = 1),
acc AS (SELECT b.* FROM b SEMI JOIN bk ON b.acct_id = bk.acct_id AND b.site_cd IS NOT DISTINCT FROM bk.site_cd)
SELECT * FROM t ANTI JOIN acc ON t.acct_id = acc.acct_id AND t.site_cd IS NOT DISTINCT FROM acc.site_cd
UNION ALL
SELECT * FROM acc
