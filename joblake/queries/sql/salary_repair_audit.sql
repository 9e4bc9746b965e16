WITH newest AS (
    SELECT salary_currency AS raw_currency, $amount(salary_max) AS amount, $dollars(salary_max) > 1000000 AS rescaled,
           $salary(salary_max) AS salary
    FROM posting_rows
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY load_date DESC, row_id DESC) = 1
)
SELECT raw_currency, rescaled,
       CASE WHEN amount IS NULL THEN 'missing' WHEN salary < 250 THEN 'below_floor' ELSE 'usable' END AS outcome,
       count(*) AS job_postings_count, min(salary) AS lowest, max(salary) AS highest
FROM newest
GROUP BY ALL
