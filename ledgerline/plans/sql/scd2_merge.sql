-- One-extract history merged with the next extract, type 2 (no delete detection).
WITH base AS (SELECT DISTINCT * FROM account_snapshot WHERE snapshot_date = DATE '2026-05-31'),
bk AS (SELECT acct_id, site_cd FROM base GROUP BY ALL HAVING count(*) = 1),
h AS (SELECT b.acct_id, b.site_cd, acct_name, tier, balance, status, opened_on, row_update_stp
      FROM base b SEMI JOIN bk ON b.acct_id = bk.acct_id AND b.site_cd IS NOT DISTINCT FROM bk.site_cd),
bat AS (SELECT DISTINCT * FROM account_snapshot WHERE snapshot_date = DATE '2026-06-30'),
bk2 AS (SELECT acct_id, site_cd FROM bat GROUP BY ALL HAVING count(*) = 1),
nb AS (SELECT b.acct_id, b.site_cd, acct_name, tier, balance, status, opened_on, row_update_stp
       FROM bat b SEMI JOIN bk2 ON b.acct_id = bk2.acct_id AND b.site_cd IS NOT DISTINCT FROM bk2.site_cd),
j AS (
  SELECT h.*, nb.acct_id IS NOT NULL AS in_batch,
         (h.acct_name, h.tier, h.balance, h.status, h.opened_on, h.row_update_stp)
           IS NOT DISTINCT FROM (nb.acct_name, nb.tier, nb.balance, nb.status, nb.opened_on, nb.row_update_stp) AS same
  FROM h LEFT JOIN nb ON h.acct_id = nb.acct_id AND h.site_cd IS NOT DISTINCT FROM nb.site_cd
)
SELECT acct_id, site_cd, acct_name, tier, balance, status, opened_on, row_update_stp,
       TIMESTAMPTZ '2026-05-31 00:00:00+00' AS sv_start_stp,
       CASE WHEN in_batch AND NOT same THEN TIMESTAMPTZ '2026-06-30 00:00:00+00' ELSE TIMESTAMPTZ '9999-12-31 23:59:59+00' END AS sv_end_stp,
       CASE WHEN in_batch AND NOT same THEN 'N' ELSE 'Y' END AS sv_curr_vrsn_flg,
       'N' AS sv_delt_flg
FROM j
UNION ALL
SELECT nb.*, TIMESTAMPTZ '2026-06-30 00:00:00+00', TIMESTAMPTZ '9999-12-31 23:59:59+00', 'Y', 'N'
FROM nb LEFT JOIN h ON h.acct_id = nb.acct_id AND h.site_cd IS NOT DISTINCT FROM nb.site_cd
WHERE h.acct_id IS NULL
   OR (h.acct_name, h.tier, h.balance, h.status, h.opened_on, h.row_update_stp)
      IS DISTINCT FROM (nb.acct_name, nb.tier, nb.balance, nb.status, nb.opened_on, nb.row_update_stp)
