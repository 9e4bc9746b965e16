-- The landed postings before their HTML is cleaned, which SQL cannot do.
WITH items AS (
    SELECT *, job_function.job_function_id AS f, group_job_function.group_job_function_id AS g,
           industries[1].industry_id AS i
    FROM crawled_jobs
)
SELECT crawl_date, job_id, title, job_description, job_requirement, salary_max, salary_min, salary_currency,
       company_id, job_url, nullif($integer(f), 0) AS job_function_id,
       nullif($integer(g), 0) AS group_job_function_id, nullif($integer(i), 0) AS industry_id
FROM items
WHERE (coalesce(f, '') = '' OR $integer(f) IS NOT NULL)
  AND (coalesce(g, '') = '' OR $integer(g) IS NOT NULL)
  AND (coalesce(i, '') = '' OR $integer(i) IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY crawl_date, job_id ORDER BY item_id DESC) = 1
