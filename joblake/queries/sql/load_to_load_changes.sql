WITH loads AS (
    SELECT load_date, job_id, dense_rank() OVER (ORDER BY load_date) AS load_no,
           load_date = min(load_date) OVER (PARTITION BY job_id) AS is_new,
           [title, job_description, job_requirement, salary_max, salary_min, salary_currency] AS texts
    FROM postings_per_load
)
SELECT max(now.load_date) AS load_date, count(now.job_id) AS listed_jobs, count(*) FILTER (now.is_new) AS new_jobs,
       count(*) FILTER (NOT now.is_new AND before.job_id IS NULL) AS returned_jobs,
       count(*) FILTER (now.job_id IS NULL) AS gone_jobs,
       count(*) FILTER (now.job_id = before.job_id AND now.texts IS DISTINCT FROM before.texts) AS changed_jobs
FROM loads now FULL JOIN loads before ON now.job_id = before.job_id AND now.load_no = before.load_no + 1
GROUP BY coalesce(now.load_no, before.load_no + 1)
HAVING listed_jobs > 0
