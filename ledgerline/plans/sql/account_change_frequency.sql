-- Monthly change counts per key by kind of change.
WITH d AS (SELECT DISTINCT ON (change_id) * FROM account_changes ORDER BY change_id)
SELECT acct_id, site_cd, CAST(date_trunc('month', seq_ts) AS DATE) AS month,
       count(*) FILTER (WHERE upper(op) IN ('I', 'U')) AS upserts,
       count(*) FILTER (WHERE upper(op) = 'D') AS deletes,
       count(*) FILTER (WHERE op IS NULL OR upper(op) NOT IN ('I', 'U', 'D')) AS other,
       count(*) AS changes
FROM d GROUP BY ALL
