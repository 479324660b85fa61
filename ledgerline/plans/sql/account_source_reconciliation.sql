WITH latest AS (SELECT max(snapshot_date) AS d FROM account_snapshot),
x AS (
  SELECT acct_id, site_cd, count(DISTINCT row(acct_name, tier, balance, status)) AS n, any_value(row(acct_name, tier, balance, status)) AS v
  FROM account_snapshot, latest WHERE snapshot_date = d GROUP BY ALL),
c AS (
  SELECT DISTINCT acct_id, site_cd, upper(op) AS op, row(acct_name, tier, balance, status) AS v,
         row_number() OVER (PARTITION BY acct_id, site_cd ORDER BY seq_ts DESC, seq_no DESC, change_id DESC) AS r
  FROM account_changes, latest WHERE seq_ts < timezone('UTC', d::TIMESTAMP) AND upper(op) IN ('I', 'U', 'D')),
f AS (SELECT acct_id, site_cd, v FROM c WHERE r = 1 AND op <> 'D'),
j AS (
  SELECT coalesce(x.acct_id, f.acct_id) AS acct_id, CASE WHEN x.n IS NULL THEN f.site_cd ELSE x.site_cd END AS site_cd,
         CASE WHEN x.n > 1 THEN 'conflict' WHEN f.v IS NULL THEN 'extract_only' WHEN x.n IS NULL THEN 'feed_only'
              WHEN x.v IS DISTINCT FROM f.v THEN 'values' END AS difference, x.v AS a, f.v AS b
  FROM x FULL JOIN f ON x.acct_id = f.acct_id AND x.site_cd IS NOT DISTINCT FROM f.site_cd)
SELECT acct_id, site_cd, difference, CASE WHEN difference = 'values' THEN list_filter([
    CASE WHEN a[1] IS DISTINCT FROM b[1] THEN 'acct_name' END, CASE WHEN a[2] IS DISTINCT FROM b[2] THEN 'tier' END,
    CASE WHEN a[3] IS DISTINCT FROM b[3] THEN 'balance' END, CASE WHEN a[4] IS DISTINCT FROM b[4] THEN 'status' END], lambda n: n IS NOT NULL)
  END AS differing_columns
FROM j WHERE difference IS NOT NULL
