SELECT calendar_year, month_number, name AS city_name, count(DISTINCT job_id) AS job_postings_count
FROM monthly_facts JOIN dimension_pointers USING (job_id) WHERE kind = 'city' GROUP BY ALL
