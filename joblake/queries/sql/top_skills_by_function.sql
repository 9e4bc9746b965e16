WITH postings AS (
    SELECT job_id, job_function_id, count(*) OVER (PARTITION BY job_function_id) AS total
    FROM silver_job_postings WHERE job_function_id IS NOT NULL
)
SELECT job_function_id,
       (row_number() OVER (PARTITION BY job_function_id ORDER BY count(*) DESC, skill_name))::INTEGER AS skill_rank,
       skill_name, count(*) AS job_postings_count, count(*) / total AS share
FROM postings JOIN posting_skills USING (job_id)
GROUP BY job_function_id, skill_name, total
QUALIFY skill_rank <= 10
