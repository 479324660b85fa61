WITH failed AS (
  SELECT audit_id FROM job_run_stats WHERE lower(status) = 'failed'
  UNION SELECT audit_id FROM object_run_stats WHERE lower(status) = 'failed' AND audit_id IN (SELECT audit_id FROM job_run_stats)),
run AS (SELECT audit_id, min(start_ts) AS started_at, list(DISTINCT run_id) AS ids FROM job_run_stats GROUP BY 1)
SELECT audit_id, started_at,
       coalesce((SELECT list_sort(list(DISTINCT target_object)) FROM object_run_stats o WHERE o.audit_id = f.audit_id AND lower(status) = 'failed'), []) AS failed_objects,
       (SELECT count(DISTINCT error_id) FROM error_log e WHERE e.job_run_id = f.audit_id OR list_contains(ids, e.job_run_id)) AS errors,
       (SELECT arg_min(row(error_message), (error_timestamp, error_id)) FROM error_log e WHERE e.job_run_id = f.audit_id OR list_contains(ids, e.job_run_id))[1] AS first_error
FROM failed f JOIN run USING (audit_id)
