-- Hourly loads and failures per target over distinct object-log rows.
SELECT target_object, time_bucket(INTERVAL 1 HOUR, load_timestamp) AS window_start,
       time_bucket(INTERVAL 1 HOUR, load_timestamp) + INTERVAL 1 HOUR AS window_end,
       count(*) AS loads, count(*) FILTER (WHERE lower(status) = 'failed') AS failed
FROM (SELECT DISTINCT * FROM object_run_stats) GROUP BY ALL
