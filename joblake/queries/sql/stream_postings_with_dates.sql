WITH dates AS (
    SELECT * FROM timelife_rows QUALIFY row_number() OVER (PARTITION BY job_id, load_date ORDER BY row_id DESC) = 1
)
SELECT job_id, load_date, $id(company_id) AS company_id,
       if($salary(salary_max) >= 250, $salary(salary_max), NULL) AS salary_max, dates.row_id IS NOT NULL AS has_dates,
       posted_date, if(expiry_date - posted_date <= 90, expiry_date - posted_date, NULL)::INTEGER AS job_lifespan_days
FROM postings_per_load LEFT JOIN dates USING (job_id, load_date)
