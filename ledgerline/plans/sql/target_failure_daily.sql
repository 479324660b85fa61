-- Daily loads, failures and failure rate per target over distinct log rows.
SELECT target_object, load_date, loads, failed, failed / loads AS failure_rate FROM (
  SELECT target_object, CAST(load_timestamp AS DATE) AS load_date, count(*) AS loads,
         count(*) FILTER (WHERE lower(status) = 'failed') AS failed
  FROM (SELECT DISTINCT * FROM object_run_stats) GROUP BY ALL
)
