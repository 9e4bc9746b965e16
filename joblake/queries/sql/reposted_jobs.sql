WITH postings AS (
    SELECT job_id, posted_date,
           coalesce(if(posted_date IS NULL, NULL, company_id || ' ' || nullif($words(title), '')),
                    job_id::VARCHAR) AS kind
    FROM silver_job_postings LEFT JOIN silver_job_timelife USING (job_id)
), gaps AS (
    SELECT *, posted_date - lag(posted_date) OVER (PARTITION BY kind ORDER BY posted_date, job_id) AS gap FROM postings
), chains AS (
    SELECT *, sum(if(gap <= 60, 0, 1)) OVER (PARTITION BY kind ORDER BY posted_date, job_id) AS chain FROM gaps
)
SELECT job_id, first_value(job_id) OVER vacancy AS vacancy_id, (row_number() OVER vacancy - 1)::INTEGER AS repost_no,
       if(gap <= 60, gap, NULL)::INTEGER AS days_since_previous
FROM chains
WINDOW vacancy AS (PARTITION BY kind, chain ORDER BY posted_date, job_id)
