WITH typed AS (
    SELECT job_id, load_date, title, $id(company_id) AS company_id, $salary(salary_max) AS salary_max,
           $salary(salary_min) AS salary_min
    FROM postings_per_load
), marked AS (
    SELECT *, (title, company_id, salary_max, salary_min) IS DISTINCT FROM
              lag((title, company_id, salary_max, salary_min)) OVER (PARTITION BY job_id ORDER BY load_date) AS changed
    FROM typed
), numbered AS (
    SELECT *, (sum(changed::INTEGER) OVER (PARTITION BY job_id ORDER BY load_date))::INTEGER AS version_no FROM marked
)
SELECT job_id, version_no, title, company_id, salary_max, salary_min, min(load_date) AS valid_from,
       lead(min(load_date)) OVER (PARTITION BY job_id ORDER BY version_no) AS valid_to, count(*) AS load_count
FROM numbered
GROUP BY job_id, version_no, title, company_id, salary_max, salary_min
