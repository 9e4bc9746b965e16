WITH days AS (
    SELECT group_job_function_id, posted_date, expiry_date,
           posted_date + unnest(range(job_lifespan_days + 1))::INTEGER AS full_date
    FROM fct_job_postings JOIN silver_job_timelife USING (job_id)
    WHERE job_lifespan_days BETWEEN 0 AND 90
)
SELECT full_date, group_job_function_id, count(*) AS open_postings, count(*) FILTER (full_date = posted_date) AS opened,
       count(*) FILTER (full_date = expiry_date) AS expiring
FROM days WHERE full_date BETWEEN '2025-01-01' AND '2027-12-30' GROUP BY ALL
