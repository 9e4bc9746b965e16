-- The parsed key of every row of the growing bronze tables; tables with a single id get 0 as the second.
SELECT 'bronze_job_postings' AS table_name, load_date, $id(job_id) AS id, 0 AS second_id FROM bronze_job_postings
UNION ALL SELECT 'bronze_job_timelife', load_date, $id(job_id), 0 FROM bronze_job_timelife
UNION ALL SELECT 'bronze_companies', load_date, $id(company_id), 0 FROM bronze_companies
UNION ALL SELECT 'bronze_skills', load_date, $id(skill_id), 0 FROM bronze_skills
UNION ALL SELECT 'bronze_job_skills', load_date, $id(job_id), $id(skill_id) FROM bronze_job_skills
UNION ALL SELECT 'bronze_job_benefits', load_date, $id(job_id), $id(benefit_id) FROM bronze_job_benefits
UNION ALL SELECT 'bronze_job_cities', load_date, $id(job_id), $id(city_id) FROM bronze_job_cities
