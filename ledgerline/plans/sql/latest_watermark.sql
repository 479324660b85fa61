-- Newest successful load time of every job and target of the specs.
WITH t AS (
  SELECT DISTINCT job_id, target_table FROM table_mtdt
  WHERE job_id IS NOT NULL AND target_table IS NOT NULL
), ok AS (
  SELECT job_id, target_object, max(load_timestamp) AS w FROM object_run_stats
  WHERE status = 'SUCCESS' GROUP BY ALL
)
SELECT t.job_id, t.target_table AS target_object,
       coalesce(ok.w, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS watermark
FROM t LEFT JOIN ok ON ok.job_id = t.job_id AND ok.target_object = t.target_table
