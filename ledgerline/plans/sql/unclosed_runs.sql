-- Runs never closed whose first start is more than a day before 2026-07-03.
WITH a AS (SELECT audit_id, bool_or(lower(status) <> 'started') AS closed FROM job_run_stats GROUP BY 1),
s AS (SELECT *, row_number() OVER (PARTITION BY audit_id ORDER BY start_ts, run_id, job_id) AS rn
      FROM job_run_stats WHERE lower(status) = 'started')
SELECT s.audit_id, CAST(trim(s.job_id) AS INTEGER) AS job_id, s.run_id, s.start_ts,
       (epoch_us(TIMESTAMPTZ '2026-07-03 00:00:00+00') - epoch_us(s.start_ts)) / 3.6e9 AS hours_open
FROM s JOIN a USING (audit_id)
WHERE rn = 1 AND NOT a.closed AND s.start_ts < TIMESTAMPTZ '2026-07-02 00:00:00+00'
