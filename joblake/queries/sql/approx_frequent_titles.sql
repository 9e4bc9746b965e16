WITH titles AS (SELECT $words(title) AS clean_title FROM silver_job_postings)
SELECT clean_title, count(*) AS approx_count
FROM titles WHERE clean_title <> '' GROUP BY clean_title
QUALIFY count(*) * 1000 >= sum(count(*)) OVER ()
