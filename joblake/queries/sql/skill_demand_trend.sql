WITH used AS (
    SELECT job_id, month_key, calendar_year * 12 + month_number AS month_no,
           count(*) OVER (PARTITION BY month_key) AS total
    FROM monthly_facts WHERE month_key >= 202509
), shares AS (
    SELECT month_key, month_no, skill_name, count(*) AS job_postings_count, count(*) / max(total) AS share
    FROM used JOIN posting_skills USING (job_id) GROUP BY ALL
)
SELECT now.month_key, now.skill_name, now.job_postings_count, now.share,
       rank() OVER (PARTITION BY now.month_key ORDER BY now.job_postings_count DESC) AS demand_rank,
       CASE WHEN now.month_no - 1 IN (SELECT month_no FROM used) THEN coalesce(before.share, 0) END AS previous_share,
       now.share / before.share AS share_ratio
FROM shares now LEFT JOIN shares before ON before.skill_name = now.skill_name AND before.month_no = now.month_no - 1
