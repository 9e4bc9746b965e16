SELECT calendar_year, month_number, g.name AS group_job_function_name, f.name AS job_function_name,
       s.name AS skill_name, job_level, count(DISTINCT job_id) AS job_postings_count
FROM monthly_facts
JOIN (FROM dimension_pointers WHERE found AND kind = 'group_job_function') g USING (job_id)
JOIN (FROM dimension_pointers WHERE found AND kind = 'job_function') f USING (job_id)
JOIN (FROM dimension_pointers WHERE found AND kind = 'skill') s USING (job_id)
WHERE month_key >= 202509
GROUP BY ALL
