-- Active specs of every listed job with its name(s) and the target's watermark.
WITH ok AS (SELECT job_id, target_object, max(load_timestamp) AS w FROM object_run_stats WHERE status = 'SUCCESS' GROUP BY ALL),
j AS (SELECT DISTINCT job_id, job_name FROM job_mtdt)
SELECT s.job_id, j.job_name, s.id, s.target_table, s.source_type, s.load_type,
       coalesce(ok.w, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS watermark
FROM table_mtdt s JOIN j ON j.job_id = s.job_id
LEFT JOIN ok ON ok.job_id = s.job_id AND ok.target_object = s.target_table
WHERE s.active_flag
