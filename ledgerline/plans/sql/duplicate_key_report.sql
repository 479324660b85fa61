-- Keys with two or more rows in one extract: repeats versus conflicting rows.
WITH r AS (SELECT *, count(*) AS c FROM account_snapshot GROUP BY ALL)
SELECT snapshot_date, acct_id, site_cd, sum(c)::BIGINT AS row_count, count(*) AS distinct_rows, count(*) > 1 AS conflicting
FROM r GROUP BY snapshot_date, acct_id, site_cd HAVING sum(c) >= 2
