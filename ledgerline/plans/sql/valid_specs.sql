-- Spec rows with an id that break no validation rule.
WITH ids AS (SELECT id, count(*) AS n FROM table_mtdt WHERE id IS NOT NULL GROUP BY 1),
jobs AS (SELECT DISTINCT job_id FROM job_mtdt WHERE job_id IS NOT NULL),
bad AS (
  SELECT DISTINCT t.id FROM table_mtdt t LEFT JOIN ids ON ids.id = t.id LEFT JOIN jobs ON jobs.job_id = t.job_id
  WHERE t.id IS NOT NULL AND (
    ids.n > 1
    OR t.source_type IS NULL OR lower(trim(t.source_type)) NOT IN ('mdm', 'blob', 'dbx', 'databricks', 'hana', 'file')
    OR NOT (t.primary_key IS NULL OR regexp_matches(t.primary_key, '^\s*$')
            OR regexp_matches(t.primary_key, '^\s*\[\s*(?:(?:''[^'']*''|"[^"]*")\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*)*)?\]\s*$'))
    OR t.job_id IS NULL OR jobs.job_id IS NULL
    OR t.target_table IS NULL OR regexp_matches(t.target_table, '^\s*$')
  )
)
SELECT t.* FROM table_mtdt t WHERE t.id IS NOT NULL AND t.id NOT IN (SELECT id FROM bad)
