-- Every rule each raw spec row breaks.
WITH ids AS (SELECT id, count(*) AS n FROM table_mtdt WHERE id IS NOT NULL GROUP BY 1),
jobs AS (SELECT DISTINCT job_id FROM job_mtdt WHERE job_id IS NOT NULL),
s AS (SELECT t.*, ids.n AS id_rows, jobs.job_id IS NOT NULL AS known_job
      FROM table_mtdt t LEFT JOIN ids ON ids.id = t.id LEFT JOIN jobs ON jobs.job_id = t.job_id)
SELECT id, target_table, 'missing_id' AS rule FROM s WHERE id IS NULL
UNION ALL SELECT id, target_table, 'duplicate_id' FROM s WHERE id_rows > 1
UNION ALL SELECT id, target_table, 'unknown_source_type' FROM s
  WHERE source_type IS NULL OR lower(trim(source_type)) NOT IN ('mdm', 'blob', 'dbx', 'databricks', 'hana', 'file')
UNION ALL SELECT id, target_table, 'bad_primary_key' FROM s
  WHERE NOT (primary_key IS NULL OR regexp_matches(primary_key, '^\s*$')
             OR regexp_matches(primary_key, '^\s*\[\s*(?:(?:''[^'']*''|"[^"]*")\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*)*)?\]\s*$'))
UNION ALL SELECT id, target_table, 'unknown_job' FROM s WHERE job_id IS NULL OR NOT known_job
UNION ALL SELECT id, target_table, 'no_target' FROM s WHERE target_table IS NULL OR regexp_matches(target_table, '^\s*$')
