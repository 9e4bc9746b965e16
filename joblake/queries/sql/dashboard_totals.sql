SELECT grouping(month_key) = 1 AS all_months, grouping(name) = 1 AS all_cities, grouping(job_level) = 1 AS all_levels,
       month_key, name AS city_name, job_level, count(DISTINCT job_id) AS job_postings_count
FROM monthly_facts JOIN dimension_pointers USING (job_id)
WHERE kind = 'city'
GROUP BY CUBE (month_key, name, job_level)
HAVING job_postings_count > 0
