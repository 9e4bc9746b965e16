WITH totals(tab_name, mart_name, column_count, row_count, postings_total) AS (
    SELECT 'KPIs Over Time', 'mart_kpis_over_time', 3, count(*), sum(job_postings_count) FROM mart_kpis_over_time
    UNION ALL
    SELECT 'Skills Analysis', 'mart_skills_deep_dive', 7, count(*), sum(job_postings_count) FROM mart_skills_deep_dive
    UNION ALL
    SELECT 'Locations Analysis', 'mart_locations_analysis', 4, count(*), sum(job_postings_count)
    FROM mart_locations_analysis
    UNION ALL
    SELECT 'Industries Analysis', 'mart_industries_analysis', 7, count(*), sum(job_postings_count)
    FROM mart_industries_analysis
    UNION ALL
    SELECT 'Job Functions Analysis', 'mart_job_functions_analysis', 7, count(*), sum(job_postings_count)
    FROM mart_job_functions_analysis
    UNION ALL
    SELECT 'Benefits Analysis', 'mart_benefits_analysis', 2, count(*), sum(job_postings_count)
    FROM mart_benefits_analysis
)
SELECT * REPLACE (coalesce(postings_total, 0)::BIGINT AS postings_total) FROM totals
