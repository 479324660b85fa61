-- The last extract opened as silver versions at 2026-07-01 by user loader.
SELECT acct_id, site_cd, acct_name, tier, balance, status, opened_on, row_update_stp, snapshot_date,
       TIMESTAMPTZ '2026-07-01 00:00:00+00' AS sv_start_stp,
       TIMESTAMPTZ '9999-12-31 23:59:59+00' AS sv_end_stp,
       TIMESTAMPTZ '2026-07-01 00:00:00+00' AS sv_add_stp,
       'loader' AS sv_add_user_id,
       TIMESTAMPTZ '2026-07-01 00:00:00+00' AS sv_update_stp,
       'loader' AS sv_update_user_id,
       'N' AS sv_delt_flg, 'Y' AS sv_curr_vrsn_flg
FROM account_snapshot WHERE snapshot_date = DATE '2026-06-30'
