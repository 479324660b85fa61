-- The reader each spec needs and what it reads.
WITH r AS (
  SELECT *,
    CASE
      WHEN lower(trim(source_type)) IN ('hana', 'dbx', 'databricks')
        THEN CASE WHEN transformation_code IS NULL OR lower(trim(transformation_code, E' \t\n\r')) IN ('', 'null') THEN 'table' ELSE 'sql' END
      WHEN lower(trim(source_type)) = 'mdm' THEN 'jdbc'
      WHEN lower(trim(source_type)) = 'blob' THEN 'files'
      WHEN lower(trim(source_type)) = 'file' THEN CASE WHEN lower(trim(source_file_type)) = 'csv.zip' THEN 'csv_zip' ELSE 'csv' END
      ELSE 'unknown'
    END AS reader
  FROM table_mtdt
)
SELECT id, target_table, reader,
  CASE reader
    WHEN 'table' THEN concat_ws('.', source_catalog, source_schema, source_table)
    WHEN 'jdbc' THEN concat_ws('.', source_schema, source_table)
    WHEN 'files' THEN source_file_path || source_table
    WHEN 'csv' THEN source_file_path || source_table || '.csv'
    WHEN 'csv_zip' THEN source_file_path || source_table || '.csv.zip'
  END AS source_name
FROM r
