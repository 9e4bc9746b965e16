SELECT kind, calendar_year, month_number, name, job_level, count(DISTINCT job_id) AS job_postings_count,
       avg(salary_max) AS avg_salary_max, avg(job_lifespan_days) AS avg_lifespan_days
FROM monthly_facts JOIN dimension_pointers USING (job_id)
WHERE found AND month_key >= 202509
GROUP BY ALL
