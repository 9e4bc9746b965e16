-- The posting fact with its level and month.
SELECT f.*, job_level, posted_date_key // 100 AS month_key, posted_date_key // 10000 AS calendar_year,
       posted_date_key // 100 % 100 AS month_number
FROM fct_job_postings f JOIN dim_job USING (job_id)
