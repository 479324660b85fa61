-- The twenty keys with the most distinct changes.
WITH k AS (SELECT acct_id, site_cd, count(DISTINCT change_id) AS changes FROM account_changes GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY changes DESC, acct_id ASC, site_cd ASC NULLS FIRST) AS INTEGER) AS rank,
       acct_id, site_cd, changes
FROM k ORDER BY rank LIMIT 20
