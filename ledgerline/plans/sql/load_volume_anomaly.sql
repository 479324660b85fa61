-- Bronze loads more than three standard deviations from the previous 20 successful loads.
WITH c AS (SELECT DISTINCT * FROM object_run_stats
           WHERE lower(layer) = 'bronze' AND lower(status) = 'success' AND records_read IS NOT NULL),
w AS (SELECT audit_id, target_object, load_timestamp, records_read,
             count(records_read) OVER k AS n, avg(records_read) OVER k AS mean_prev, stddev_samp(records_read) OVER k AS sd_prev
      FROM c WINDOW k AS (PARTITION BY target_object ORDER BY load_timestamp, audit_id ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
SELECT audit_id, target_object, load_timestamp, records_read, mean_prev, sd_prev, (records_read - mean_prev) / sd_prev AS z
FROM w WHERE n >= 5 AND sd_prev > 0 AND abs((records_read - mean_prev) / sd_prev) > 3
