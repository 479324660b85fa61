-- Live keys of one extract flagged deleted when absent from the next full extract.
WITH base AS (SELECT DISTINCT * FROM account_snapshot WHERE snapshot_date = DATE '2026-05-31'),
bk AS (SELECT acct_id, site_cd FROM base GROUP BY ALL HAVING count(*) = 1),
t AS (SELECT b.acct_id, b.site_cd, acct_name, tier, balance, status
      FROM base b SEMI JOIN bk ON b.acct_id = bk.acct_id AND b.site_cd IS NOT DISTINCT FROM bk.site_cd),
s AS (SELECT DISTINCT acct_id, site_cd FROM account_snapshot WHERE snapshot_date = DATE '2026-06-30')
SELECT t.acct_id, t.site_cd, acct_name, tier, balance, status,
       CASE WHEN s.acct_id IS NULL THEN TIMESTAMPTZ '2026-06-30 00:00:00+00' ELSE TIMESTAMPTZ '9999-12-31 23:59:59+00' END AS sv_end_stp,
       CASE WHEN s.acct_id IS NULL THEN TIMESTAMPTZ '2026-06-30 00:00:00+00' ELSE TIMESTAMPTZ '2026-05-31 00:00:00+00' END AS sv_update_stp,
       CASE WHEN s.acct_id IS NULL THEN 'Y' ELSE 'N' END AS sv_delt_flg,
       'Y' AS sv_curr_vrsn_flg
FROM t LEFT JOIN s ON t.acct_id = s.acct_id AND t.site_cd IS NOT DISTINCT FROM s.site_cd
