-- Type 2 history from the change feed, one version per effective change.
WITH a AS (SELECT DISTINCT ON (change_id) * FROM account_changes WHERE upper(op) IN ('I', 'U', 'D') ORDER BY change_id),
e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY acct_id, site_cd, seq_ts ORDER BY seq_no DESC) AS r FROM a) WHERE r = 1),
l AS (
  SELECT *, upper(op) = 'D' AS is_del,
         lag(upper(op) = 'D') OVER k AS prev_del,
         lag(struct_pack(acct_name, tier, balance, status)) OVER k AS prev_body
  FROM e WINDOW k AS (PARTITION BY acct_id, site_cd ORDER BY seq_ts)
),
f AS (
  SELECT *,
    (NOT is_del AND (prev_del IS NULL OR prev_del OR prev_body IS DISTINCT FROM struct_pack(acct_name, tier, balance, status))) AS opens,
    (is_del AND prev_del IS NOT NULL AND NOT prev_del) AS ends
  FROM l
),
g AS (
  SELECT *, lead(seq_ts) OVER k AS n1t, lead(is_del) OVER k AS n1d, lead(seq_ts, 2) OVER k AS n2t
  FROM f WHERE opens OR ends WINDOW k AS (PARTITION BY acct_id, site_cd ORDER BY seq_ts)
)
SELECT acct_id, site_cd, acct_name, tier, balance, status,
       seq_ts AS sv_start_stp,
       coalesce(n1t, TIMESTAMPTZ '9999-12-31 23:59:59+00') AS sv_end_stp,
       CASE WHEN n1d THEN 'Y' ELSE 'N' END AS sv_delt_flg,
       CASE WHEN n1t IS NULL THEN 'Y' WHEN n1d AND n2t IS NULL THEN 'Y' ELSE 'N' END AS sv_curr_vrsn_flg
FROM g WHERE opens
