SELECT crawl_date, 'skill' AS link_kind, job_id, skill_id AS linked_id FROM usable_skills
UNION
SELECT crawl_date, 'benefit', job_id, benefit_id FROM usable_benefits
