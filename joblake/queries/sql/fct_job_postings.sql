SELECT job_id, company_id,
       if(posted_date BETWEEN '2025-01-01' AND '2027-12-30', strftime(posted_date, '%Y%m%d')::INTEGER, NULL)
           AS posted_date_key,
       job_function_id, group_job_function_id, industry_id,
       if(salary_max >= 250, salary_max, NULL) AS salary_max, if(salary_min >= 250, salary_min, NULL) AS salary_min,
       if(expiry_date - posted_date <= 90, expiry_date - posted_date, NULL)::INTEGER AS job_lifespan_days
FROM silver_job_postings LEFT JOIN silver_job_timelife USING (job_id)
