-- The bronze skill links in which both ids are valid.
SELECT *
FROM (SELECT $id(job_id) AS job_id, $id(skill_id) AS skill_id, load_date FROM bronze_job_skills)
WHERE job_id IS NOT NULL AND skill_id IS NOT NULL
