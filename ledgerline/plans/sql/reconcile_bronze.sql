-- Bronze object loads reconciled: rows read against rows written.
SELECT audit_id, target_object, records_read, records_written,
       CASE WHEN records_read = records_written THEN 'SUCCESS' ELSE 'FAILED' END AS reconciled
FROM object_run_stats
WHERE lower(layer) = 'bronze'
