-- Rows, distinct rows and extra copies of each raw log and source table.
WITH c AS (
  SELECT 'object_run_stats' AS table_name, (SELECT count(*) FROM object_run_stats) AS row_count,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM object_run_stats)) AS distinct_rows
  UNION ALL SELECT 'job_run_stats', (SELECT count(*) FROM job_run_stats), (SELECT count(*) FROM (SELECT DISTINCT * FROM job_run_stats))
  UNION ALL SELECT 'account_snapshot', (SELECT count(*) FROM account_snapshot), (SELECT count(*) FROM (SELECT DISTINCT * FROM account_snapshot))
  UNION ALL SELECT 'account_changes', (SELECT count(*) FROM account_changes), (SELECT count(*) FROM (SELECT DISTINCT * FROM account_changes))
)
SELECT table_name, row_count, distinct_rows, row_count - distinct_rows AS extra_copies FROM c
