-- Per run: expected active spec ids of its job, those loaded, missing and extra.
WITH r AS (SELECT audit_id, max(CAST(trim(job_id) AS INTEGER)) AS job_id FROM job_run_stats GROUP BY 1),
e AS (SELECT DISTINCT job_id, id FROM table_mtdt WHERE active_flag AND id IS NOT NULL),
ec AS (SELECT job_id, count(*) AS n FROM e GROUP BY 1),
o AS (SELECT DISTINCT audit_id, mtdt_id FROM object_run_stats WHERE mtdt_id IS NOT NULL),
x AS (SELECT o.audit_id, count(*) FILTER (WHERE e.id IS NOT NULL) AS loaded, count(*) FILTER (WHERE e.id IS NULL) AS extra
      FROM o JOIN r USING (audit_id) LEFT JOIN e ON e.job_id = r.job_id AND e.id = o.mtdt_id GROUP BY 1)
SELECT r.audit_id, r.job_id,
       coalesce(ec.n, 0) AS expected, coalesce(x.loaded, 0) AS loaded,
       coalesce(ec.n, 0) - coalesce(x.loaded, 0) AS missing, coalesce(x.extra, 0) AS extra
FROM r LEFT JOIN x USING (audit_id) LEFT JOIN ec ON ec.job_id = r.job_id
