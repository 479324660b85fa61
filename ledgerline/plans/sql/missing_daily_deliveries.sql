-- Business days of the first half of 2026 without a valid delivery, per source table.
WITH folders AS (
  SELECT source_table, regexp_extract(file_path, '^(.*/)', 1) AS folder,
         count(*) FILTER (WHERE content IS NOT NULL) AS present,
         max(CASE WHEN content IS NOT NULL THEN octet_length(content) END) AS sz
  FROM landing_files GROUP BY 1, 2
),
f2 AS (SELECT *, CAST(strptime(substr(string_split(folder, '/')[-2], 1, 8), '%Y%m%d') AS DATE) AS bd,
              present = 1 AND sz > 0 AS valid FROM folders),
per AS (SELECT source_table, bd, count(*) AS deliveries, bool_or(valid) AS anyv FROM f2 GROUP BY 1, 2),
cal AS (SELECT t.source_table, CAST(r.d AS DATE) AS business_date
        FROM (VALUES ('shipment'), ('return_note'), ('price_list')) t(source_table),
             range(TIMESTAMP '2026-01-01', TIMESTAMP '2026-07-01', INTERVAL 1 DAY) r(d))
SELECT cal.source_table, cal.business_date, coalesce(per.deliveries, 0) AS deliveries
FROM cal LEFT JOIN per ON per.source_table = cal.source_table AND per.bd = cal.business_date
WHERE NOT coalesce(per.anyv, false)
