WITH links(link_kind, job_id, linked_id) AS (
    SELECT 'skill', $id(job_id), $id(skill_id) FROM bronze_job_skills
    UNION SELECT 'benefit', $id(job_id), $id(benefit_id) FROM bronze_job_benefits
    UNION SELECT 'city', $id(job_id), $id(city_id) FROM bronze_job_cities
)
SELECT * FROM links WHERE job_id IN (SELECT job_id FROM posting_rows)
