SELECT job_id, p.title, job_level, company_id, salary_max, salary_min, p.last_updated_date, first_load_date, load_count
FROM silver_job_postings p
JOIN dim_job USING (job_id)
JOIN (SELECT job_id, min(load_date) AS first_load_date, count(*) AS load_count FROM postings_per_load GROUP BY job_id)
    USING (job_id)
