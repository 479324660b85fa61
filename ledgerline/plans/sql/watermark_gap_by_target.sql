WITH target AS (SELECT DISTINCT job_id, target_table AS t FROM table_mtdt WHERE job_id IS NOT NULL AND target_table IS NOT NULL),
day AS (SELECT DISTINCT snapshot_date AS d FROM account_snapshot),
mark AS (
  SELECT g.job_id, t, d, coalesce(max(o.load_timestamp), timezone('UTC', TIMESTAMP '1900-01-01')) AS w
  FROM (SELECT * FROM target, day) g LEFT JOIN object_run_stats o
    ON o.job_id = g.job_id AND o.target_object = t AND o.status = 'SUCCESS' AND o.load_timestamp < timezone('UTC', d::TIMESTAMP)
  GROUP BY ALL),
counted AS (
  SELECT d, w, count(*) FILTER (row_update_stp > w) AS a, count(*) FILTER (row_update_stp = w) AS n, count(*) FILTER (row_update_stp < w) AS b
  FROM (SELECT DISTINCT d, w FROM mark) JOIN account_snapshot ON snapshot_date = d GROUP BY ALL)
SELECT job_id, t AS target_object, d AS snapshot_date, w AS watermark, a AS changed_after, n AS changed_at, b AS changed_before
FROM mark JOIN counted USING (d, w)
