SELECT DISTINCT job_id, skill_id, skill_name FROM skill_link_rows LEFT JOIN silver_skills USING (skill_id)
