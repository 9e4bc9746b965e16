SELECT group_job_function_id, job_level, count(*) AS salary_count, quantile_cont(salary_max, 0.25) AS p25,
       quantile_cont(salary_max, 0.5) AS p50, quantile_cont(salary_max, 0.75) AS p75
FROM salaries_with_peers GROUP BY ALL
