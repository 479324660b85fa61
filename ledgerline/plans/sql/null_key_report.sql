-- NULL counts of the key columns of the extracts and the change feed.
SELECT 'account_snapshot' AS table_name, 'acct_id' AS column_name, count(*) FILTER (WHERE acct_id IS NULL) AS null_rows, count(*) AS total_rows FROM account_snapshot
UNION ALL SELECT 'account_snapshot', 'site_cd', count(*) FILTER (WHERE site_cd IS NULL), count(*) FROM account_snapshot
UNION ALL SELECT 'account_changes', 'acct_id', count(*) FILTER (WHERE acct_id IS NULL), count(*) FROM account_changes
UNION ALL SELECT 'account_changes', 'site_cd', count(*) FILTER (WHERE site_cd IS NULL), count(*) FROM account_changes
