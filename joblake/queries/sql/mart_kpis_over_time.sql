SELECT calendar_year, month_number, count(DISTINCT job_id) AS job_postings_count
FROM monthly_facts WHERE month_key >= 202509 GROUP BY ALL
