-- Rows stored by writing every change, and by writing the changes with op Z (none).
SELECT 'all' AS write_case, count(*) AS rows_written FROM account_changes
UNION ALL SELECT 'none', count(*) FILTER (WHERE op = 'Z') FROM account_changes
