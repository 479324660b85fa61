-- Current state from the whole feed: the greatest (seq_ts, seq_no) accepted change per key.
WITH a AS (SELECT * FROM account_changes WHERE upper(op) IN ('I', 'U', 'D')),
w AS (SELECT *, row_number() OVER (PARTITION BY acct_id, site_cd ORDER BY seq_ts DESC, seq_no DESC) AS r FROM a)
SELECT acct_id, site_cd, acct_name, tier, balance, status, row_update_stp, seq_no AS last_seq_no
FROM w WHERE r = 1 AND upper(op) <> 'D'
