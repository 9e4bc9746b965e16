-- The entries of all seven dimensions.
SELECT lookup_kind AS kind, entry_id AS id, entry_name AS name FROM silver_lookups
UNION ALL SELECT 'company', company_id, company_name FROM silver_companies
UNION ALL SELECT 'skill', skill_id, skill_name FROM silver_skills
