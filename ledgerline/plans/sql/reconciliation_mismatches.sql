-- Distinct loads logged as successful whose read and written counts differ.
SELECT *, records_read - records_written AS diff
FROM (SELECT DISTINCT * FROM object_run_stats)
WHERE lower(status) = 'success'
  AND (records_read IS DISTINCT FROM records_written OR records_read IS NULL OR records_written IS NULL)
