-- The job sheet without the reader's rescue column.
SELECT job_description, job_id, job_name FROM job_mtdt
