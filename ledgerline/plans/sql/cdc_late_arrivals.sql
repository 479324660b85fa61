-- Changes that arrived after a newer change of the same key, counted pairwise.
WITH d AS (SELECT DISTINCT ON (change_id) * FROM account_changes ORDER BY change_id),
p AS (
  SELECT a.change_id, count(*) AS n
  FROM d a JOIN d b
    ON a.acct_id = b.acct_id AND a.site_cd IS NOT DISTINCT FROM b.site_cd AND a.change_id <> b.change_id
   AND (b.seq_ts > a.seq_ts OR (b.seq_ts = a.seq_ts AND b.seq_no > a.seq_no))
   AND b.ingest_ts < a.ingest_ts
  GROUP BY a.change_id
)
SELECT a.change_id, a.acct_id, a.site_cd, a.seq_ts, a.ingest_ts,
       (epoch_us(a.ingest_ts) - epoch_us(a.seq_ts)) / 1e6 AS lag_s,
       p.n AS overtaken_by
FROM d a JOIN p USING (change_id)
