SELECT job_id, title, $words(job_description) AS job_description, $words(job_requirement) AS job_requirement,
       $salary(salary_max) AS salary_max, $salary(salary_min) AS salary_min,
       CASE WHEN upper(salary_currency) = 'VND' THEN 'USD' ELSE salary_currency END AS salary_currency,
       $id(company_id) AS company_id, job_url, load_date AS last_updated_date, $id(job_function_id) AS job_function_id,
       $id(group_job_function_id) AS group_job_function_id, $id(industry_id) AS industry_id
FROM posting_rows
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY load_date DESC, row_id DESC) = 1
