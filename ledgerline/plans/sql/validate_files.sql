-- A verdict per delivery folder.
SELECT folder, CAST(present AS INTEGER) AS files_present,
       CASE WHEN present = 0 THEN 'MISSING' WHEN present >= 2 THEN 'INVALID_PATH' WHEN sz = 0 THEN 'EMPTY' ELSE 'OK' END AS verdict
FROM (
  SELECT regexp_extract(file_path, '^(.*/)', 1) AS folder,
         count(*) FILTER (WHERE content IS NOT NULL) AS present,
         max(CASE WHEN content IS NOT NULL THEN octet_length(content) END) AS sz
  FROM landing_files GROUP BY 1
)
