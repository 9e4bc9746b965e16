SELECT calendar_year, month_number, count(*) AS job_postings_count, count(DISTINCT vacancy_id) AS vacancy_count,
       count(*) FILTER (repost_no = 0) AS new_vacancy_count
FROM monthly_facts JOIN reposted_jobs USING (job_id)
WHERE month_key >= 202509
GROUP BY ALL
