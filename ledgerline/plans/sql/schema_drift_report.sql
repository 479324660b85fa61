-- Landed CSV files whose header differs from the expected columns under the table's delimiter.
WITH f AS (SELECT file_path, source_table, content FROM landing_files
           WHERE file_path LIKE '%.csv' AND content IS NOT NULL AND octet_length(content) > 0),
h AS (SELECT file_path, source_table,
             regexp_replace(split_part(decode(content), chr(10), 1), chr(13) || '$', '') AS header_line,
             CASE source_table WHEN 'shipment' THEN ',' WHEN 'return_note' THEN '|' WHEN 'price_list' THEN chr(9) END AS d
      FROM f)
SELECT file_path, source_table, header_line, CAST(len(string_split(header_line, d)) AS INTEGER) AS fields
FROM h
WHERE string_split(header_line, d) IS DISTINCT FROM ['acct_id', 'site_cd', 'acct_name', 'tier', 'balance', 'status', 'notes', 'row_update_stp']
