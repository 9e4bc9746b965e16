-- The bronze postings that have a valid job id.
SELECT * FROM (SELECT * REPLACE ($id(job_id) AS job_id) FROM bronze_job_postings) WHERE job_id IS NOT NULL
