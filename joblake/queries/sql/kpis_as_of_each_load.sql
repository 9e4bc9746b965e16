WITH known AS (
    SELECT as_of_date, job_id, posted_date
    FROM (SELECT DISTINCT load_date AS as_of_date FROM bronze_job_postings)
    JOIN timelife_rows t ON t.load_date <= as_of_date
    JOIN (SELECT job_id, min(load_date) AS first_load FROM posting_rows GROUP BY job_id) USING (job_id)
    WHERE first_load <= as_of_date
    QUALIFY row_number() OVER (PARTITION BY as_of_date, job_id ORDER BY t.load_date DESC, row_id DESC) = 1
)
SELECT as_of_date, year(posted_date)::INTEGER AS calendar_year, month(posted_date)::INTEGER AS month_number,
       count(*) AS job_postings_count
FROM known WHERE posted_date BETWEEN '2025-09-01' AND '2027-12-30' GROUP BY ALL
