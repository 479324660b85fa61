-- New, changed, unchanged and deleted keys between consecutive extracts (set comparison).
WITH d AS (SELECT DISTINCT * FROM account_snapshot),
dates AS (SELECT d AS cur, lag(d) OVER (ORDER BY d) AS prev FROM (SELECT DISTINCT snapshot_date AS d FROM account_snapshot)),
pairs AS (SELECT * FROM dates WHERE prev IS NOT NULL),
cur AS (SELECT p.cur AS cmp, d.* EXCLUDE (snapshot_date) FROM d JOIN pairs p ON d.snapshot_date = p.cur),
prv AS (SELECT p.cur AS cmp, d.* EXCLUDE (snapshot_date) FROM d JOIN pairs p ON d.snapshot_date = p.prev),
cur_only AS (SELECT * FROM cur EXCEPT SELECT * FROM prv),
prv_only AS (SELECT * FROM prv EXCEPT SELECT * FROM cur),
k AS (
  SELECT cmp, acct_id, site_cd, bool_or(side = 'c') AS c, bool_or(side = 'p') AS p
  FROM (SELECT cmp, acct_id, site_cd, 'c' AS side FROM cur UNION ALL SELECT cmp, acct_id, site_cd, 'p' FROM prv)
  GROUP BY ALL
),
diff AS (
  SELECT DISTINCT cmp, acct_id, site_cd
  FROM (SELECT cmp, acct_id, site_cd FROM cur_only UNION ALL SELECT cmp, acct_id, site_cd FROM prv_only)
)
SELECT k.cmp AS snapshot_date,
       count(*) FILTER (WHERE c AND NOT p) AS new_keys,
       count(*) FILTER (WHERE c AND p AND diff.cmp IS NOT NULL) AS changed_keys,
       count(*) FILTER (WHERE c AND p AND diff.cmp IS NULL) AS unchanged_keys,
       count(*) FILTER (WHERE p AND NOT c) AS deleted_keys
FROM k LEFT JOIN diff
  ON diff.cmp = k.cmp AND diff.acct_id = k.acct_id AND diff.site_cd IS NOT DISTINCT FROM k.site_cd
GROUP BY k.cmp
