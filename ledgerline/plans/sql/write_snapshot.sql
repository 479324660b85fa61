-- The target after the last extract replaced the first.
SELECT * FROM account_snapshot WHERE snapshot_date = DATE '2026-06-30'
