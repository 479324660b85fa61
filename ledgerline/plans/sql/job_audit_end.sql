-- Closing state of every run with a closing row; FAILED when any object load failed.
WITH closing AS (
  SELECT audit_id, status, end_ts,
         row_number() OVER (PARTITION BY audit_id ORDER BY end_ts DESC NULLS LAST, status DESC) AS r
  FROM job_run_stats WHERE lower(status) <> 'started'
), failed AS (
  SELECT DISTINCT audit_id FROM object_run_stats WHERE lower(status) = 'failed'
)
SELECT c.audit_id,
       CASE WHEN f.audit_id IS NOT NULL THEN 'FAILED' ELSE c.status END AS status,
       c.end_ts
FROM closing c LEFT JOIN failed f USING (audit_id)
WHERE c.r = 1
