SELECT job_id, group_job_function_id, job_level, salary_max,
       quantile_cont(salary_max, 0.5) OVER peers AS peer_median, count(*) OVER peers AS peer_count
FROM silver_job_postings JOIN dim_job USING (job_id)
WHERE salary_max >= 250
WINDOW peers AS (PARTITION BY group_job_function_id, job_level)
