-- Daily run counts by outcome and mean duration of closed runs per job.
WITH r AS (SELECT *, lower(status) <> 'started' AS closed FROM job_run_stats),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY audit_id ORDER BY closed DESC, end_ts DESC NULLS LAST, status DESC) AS rn FROM r) WHERE rn = 1)
SELECT CAST(trim(job_id) AS INTEGER) AS job_id, CAST(start_ts AS DATE) AS run_date, count(*) AS runs,
       count(*) FILTER (WHERE closed AND lower(status) IN ('success', 'completed')) AS succeeded,
       count(*) FILTER (WHERE closed AND lower(status) = 'failed') AS failed,
       count(*) FILTER (WHERE NOT closed) AS open_runs,
       avg(CASE WHEN closed THEN (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 END) AS mean_duration_s
FROM c GROUP BY 1, 2
