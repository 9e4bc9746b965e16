WITH days AS (SELECT range::DATE AS full_date FROM range(DATE '2025-01-01', DATE '2027-12-31', INTERVAL 1 DAY))
SELECT strftime(full_date, '%Y%m%d')::INTEGER AS date_key, full_date, year(full_date)::INTEGER AS calendar_year,
       quarter(full_date)::INTEGER AS calendar_quarter, month(full_date)::INTEGER AS month_number,
       rpad(monthname(full_date), 9, ' ') AS month_name, isodow(full_date)::INTEGER AS day_number_of_week,
       rpad(dayname(full_date), 9, ' ') AS day_name, isodow(full_date) > 5 AS is_weekend,
       count(job_id) AS job_postings_count
FROM days LEFT JOIN fct_job_postings ON posted_date_key = strftime(full_date, '%Y%m%d')::INTEGER
GROUP BY full_date
