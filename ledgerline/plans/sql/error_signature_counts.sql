-- Error messages grouped into signatures (first line, digit runs as #) per level.
SELECT regexp_replace(regexp_replace(split_part(error_message, chr(10), 1), '[0-9]+', '#', 'g'), '^\s+|\s+$', '', 'g') AS signature,
       upper(regexp_replace(level, '^\s+|\s+$', '', 'g')) AS level,
       count(*) AS errors, count(DISTINCT job_id) AS jobs,
       min(error_timestamp) AS first_seen, max(error_timestamp) AS last_seen
FROM error_log GROUP BY 1, 2
