-- Files that landed more than 48 hours after their business date.
SELECT * FROM (
  SELECT file_id, file_path, source_table, bd AS business_date, landed_at,
         (epoch_us(landed_at) - epoch_us(CAST(bd AS TIMESTAMPTZ))) / 3.6e9 AS delay_hours
  FROM (SELECT *, CAST(strptime(substr(string_split(file_path, '/')[-2], 1, 8), '%Y%m%d') AS DATE) AS bd FROM landing_files)
) WHERE delay_hours > 48
