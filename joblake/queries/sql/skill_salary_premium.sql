SELECT skill_name, count(*) AS salary_count, geomean(salary_max / peer_median) AS pay_index
FROM salaries_with_peers JOIN posting_skills USING (job_id)
GROUP BY skill_name
HAVING count(*) >= 10
