-- Object-log rows decided from each logged outcome taken as a call.
SELECT audit_id, job_id, mtdt_id, layer, run_id, source_object, target_object, load_type,
       records_read,
       CASE WHEN lower(status) = 'failed' THEN 0 ELSE records_written END AS records_written,
       load_timestamp,
       CASE
         WHEN lower(status) = 'success' AND lower(layer) IN ('bronze', 'silver')
           THEN CASE WHEN records_read = records_written THEN 'SUCCESS' ELSE 'FAILED' END
         ELSE status
       END AS status
FROM object_run_stats
