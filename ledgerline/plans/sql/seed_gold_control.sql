-- One never-published control row per distinct upper-cased gold target.
SELECT DISTINCT upper(target_table) AS table_name, CAST(NULL AS TIMESTAMPTZ) AS load_date, true AS is_history
FROM table_mtdt WHERE target_schema = 'gold' AND target_table IS NOT NULL
