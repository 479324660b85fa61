-- dev_/stg_/prd_ word prefixes pointed at environment qa.
SELECT id,
  regexp_replace(source_catalog, '(^|[^A-Za-z0-9_])(dev|stg|prd)_', '\1qa_', 'g') AS source_catalog,
  regexp_replace(target_catalog, '(^|[^A-Za-z0-9_])(dev|stg|prd)_', '\1qa_', 'g') AS target_catalog,
  regexp_replace(transformation_code, '(^|[^A-Za-z0-9_])(dev|stg|prd)_', '\1qa_', 'g') AS transformation_code
FROM table_mtdt
