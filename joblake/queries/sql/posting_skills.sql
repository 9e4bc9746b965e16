-- The distinct non-empty skill names of each posting.
SELECT DISTINCT job_id, skill_name
FROM skill_link_rows JOIN silver_skills USING (skill_id)
WHERE skill_name <> '' AND job_id IN (SELECT job_id FROM posting_rows)
