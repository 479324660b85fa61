-- Newest row of every key whose newest extract holds exactly one distinct row.
WITH d AS (SELECT DISTINCT * FROM account_snapshot),
m AS (SELECT acct_id, site_cd, max(snapshot_date) AS md FROM account_snapshot GROUP BY ALL),
n AS (SELECT d.* FROM d JOIN m ON d.acct_id = m.acct_id AND d.site_cd IS NOT DISTINCT FROM m.site_cd AND d.snapshot_date = m.md),
c AS (SELECT acct_id, site_cd FROM n GROUP BY ALL HAVING count(*) = 1)
SELECT n.* FROM n JOIN c ON n.acct_id = c.acct_id AND n.site_cd IS NOT DISTINCT FROM c.site_cd
