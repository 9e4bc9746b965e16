-- The crawled items that have an integer job id.
SELECT * FROM (SELECT * REPLACE ($integer(job_id) AS job_id) FROM crawled_postings) WHERE job_id IS NOT NULL
