-- The bronze timelife rows that have a valid job id, with real dates.
SELECT *
FROM (SELECT row_id, load_date, $id(job_id) AS job_id, $date(created_on_date_key) AS posted_date,
             $date(expired_on_date_key) AS expiry_date
      FROM bronze_job_timelife)
WHERE job_id IS NOT NULL
