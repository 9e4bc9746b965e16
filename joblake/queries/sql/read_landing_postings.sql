SELECT record_id, cells[1] AS job_id, cells[2] AS title, cells[3] AS job_description, cells[4] AS job_requirement,
       cells[5] AS salary_max, cells[6] AS salary_min, cells[7] AS salary_currency, cells[8] AS company_id,
       cells[9] AS job_url, cells[10] AS job_function_id, cells[11] AS group_job_function_id, cells[12] AS industry_id,
       crawl_date AS load_date
FROM landing_cells
WHERE file_name = 'job_postings.csv' AND len(cells) <= 12
