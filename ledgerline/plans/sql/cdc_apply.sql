-- Changes after the first extract applied to its single-row keys; last change wins.
WITH base AS (SELECT DISTINCT * FROM account_snapshot WHERE snapshot_date = DATE '2026-01-31'),
bk AS (SELECT acct_id, site_cd FROM base GROUP BY ALL HAVING count(*) = 1),
t AS (SELECT b.acct_id, b.site_cd, acct_name, tier, balance, status
      FROM base b SEMI JOIN bk ON b.acct_id = bk.acct_id AND b.site_cd IS NOT DISTINCT FROM bk.site_cd),
c AS (SELECT * FROM account_changes WHERE seq_ts > TIMESTAMPTZ '2026-01-31 00:00:00+00' AND upper(op) IN ('I', 'U', 'D')),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY acct_id, site_cd ORDER BY seq_ts DESC, seq_no DESC) AS r FROM c) WHERE r = 1)
SELECT t.* FROM t ANTI JOIN w ON t.acct_id = w.acct_id AND t.site_cd IS NOT DISTINCT FROM w.site_cd
UNION ALL
SELECT acct_id, site_cd, acct_name, tier, balance, status FROM w WHERE upper(op) <> 'D'
