WITH RECURSIVE link AS (
  SELECT DISTINCT source_table AS a, target_table AS b FROM table_mtdt WHERE active_flag AND source_table IS NOT NULL AND target_table IS NOT NULL),
last AS (
  SELECT CAST(timezone('UTC', load_timestamp) AS DATE) AS d, target_object AS t, lower(status) = 'failed' AS f,
         rank() OVER (PARTITION BY d, t ORDER BY load_timestamp DESC) AS r
  FROM object_run_stats),
failed AS (SELECT DISTINCT d, t FROM last WHERE r = 1 AND f AND t IN (SELECT b FROM link)),
plan AS (SELECT d, t FROM failed UNION SELECT p.d, l.b FROM plan p JOIN link l ON l.a = p.t)
SELECT p.d AS load_date, p.t AS target_table, (p.d, p.t) IN (SELECT (d, t) FROM failed) AS failed,
       coalesce(list_sort(list(DISTINCT q.t) FILTER (q.t IS NOT NULL)), []) AS run_after
FROM plan p LEFT JOIN link l ON l.b = p.t AND l.a <> p.t LEFT JOIN plan q ON q.d = p.d AND q.t = l.a
GROUP BY p.d, p.t
