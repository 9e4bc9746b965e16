WITH names AS (
    SELECT job_id,
           max(name) FILTER (kind = 'job_function') AS job_function_name,
           max(name) FILTER (kind = 'group_job_function') AS group_job_function_name,
           max(name) FILTER (kind = 'industry') AS industry_name,
           string_agg(name, ', ' ORDER BY name) FILTER (kind = 'skill') AS all_skills,
           string_agg(name, ', ' ORDER BY name) FILTER (kind = 'city') AS all_cities,
           string_agg(name, ', ' ORDER BY name) FILTER (kind = 'benefit') AS all_benefits
    FROM dimension_pointers GROUP BY job_id
)
SELECT job_id, title, job_level, names.* EXCLUDE (job_id), job_description, job_requirement
FROM dim_job JOIN names USING (job_id)
WHERE all_skills || all_cities || group_job_function_name || industry_name IS NOT NULL
