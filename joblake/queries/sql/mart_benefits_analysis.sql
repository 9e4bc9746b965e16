SELECT name AS benefit_name, count(DISTINCT job_id) AS job_postings_count
FROM dimension_pointers WHERE found AND kind = 'benefit' GROUP BY ALL
