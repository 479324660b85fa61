-- One row per run: its closing row (greatest end time, then status) or its started row.
WITH r AS (SELECT *, lower(status) <> 'started' AS closed FROM job_run_stats),
c AS (SELECT *, row_number() OVER (PARTITION BY audit_id ORDER BY closed DESC, end_ts DESC NULLS LAST, status DESC) AS rn FROM r)
SELECT audit_id, CAST(trim(job_id) AS INTEGER) AS job_id, lower(layer) AS layer, run_id,
       upper(trim(status)) AS status, start_ts,
       CASE WHEN closed THEN end_ts END AS end_ts,
       CASE WHEN closed THEN (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 END AS duration_s
FROM c WHERE rn = 1
