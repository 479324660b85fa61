-- Objects, failures and rows read and written per run over distinct log rows.
SELECT audit_id, max(job_id) AS job_id, count(*) AS objects,
       count(*) FILTER (WHERE lower(status) = 'failed') AS failed_objects,
       CAST(sum(records_read) AS BIGINT) AS rows_read, CAST(sum(records_written) AS BIGINT) AS rows_written,
       min(load_timestamp) AS first_load, max(load_timestamp) AS last_load
FROM (SELECT DISTINCT * FROM object_run_stats) GROUP BY audit_id
