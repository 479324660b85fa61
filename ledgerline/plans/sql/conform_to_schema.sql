-- Run-log rows cast by name to the closing-row schema.
SELECT audit_id, CAST(trim(job_id) AS INTEGER) AS job_id, layer, run_id, status, start_ts, end_ts
FROM job_run_stats
