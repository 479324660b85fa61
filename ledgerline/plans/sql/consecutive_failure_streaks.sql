-- Maximal runs of three or more consecutive failed loads of one target.
WITH d AS (SELECT DISTINCT * FROM object_run_stats),
o AS (SELECT target_object, load_timestamp, lower(status) = 'failed' AS f,
             sum(CASE WHEN lower(status) = 'failed' THEN 0 ELSE 1 END)
               OVER (PARTITION BY target_object ORDER BY load_timestamp, audit_id, status ROWS UNBOUNDED PRECEDING) AS g
      FROM d)
SELECT target_object, min(load_timestamp) AS streak_start, max(load_timestamp) AS streak_end, count(*) AS failures
FROM o WHERE f GROUP BY target_object, g HAVING count(*) >= 3
