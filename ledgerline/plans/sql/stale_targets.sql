-- Active targets whose last success at or before 2026-07-01 is older than two days, or missing.
WITH t AS (SELECT DISTINCT job_id, target_table FROM table_mtdt WHERE active_flag AND job_id IS NOT NULL AND target_table IS NOT NULL),
ok AS (SELECT job_id, target_object, max(load_timestamp) AS m FROM object_run_stats
       WHERE lower(status) = 'success' AND load_timestamp <= TIMESTAMPTZ '2026-07-01 00:00:00+00' GROUP BY ALL)
SELECT t.job_id, t.target_table, ok.m AS last_success,
       (ok.m IS NULL OR ok.m < TIMESTAMPTZ '2026-06-29 00:00:00+00') AS stale
FROM t LEFT JOIN ok ON ok.job_id = t.job_id AND ok.target_object = t.target_table
