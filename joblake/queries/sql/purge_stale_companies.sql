WITH companies AS (SELECT *, max(last_updated_date) OVER () - last_updated_date > 60 AS stale FROM silver_companies)
SELECT job_id, if(stale, NULL, company_id) AS company_id, if(stale, NULL, company_name) AS company_name,
       coalesce(stale, false) AS detached
FROM silver_job_postings LEFT JOIN companies USING (company_id)
