WITH pointers(job_id, kind, id) AS (
    SELECT job_id, link_kind, linked_id FROM silver_bridges
    UNION ALL
    SELECT job_id, unnest(['group_job_function', 'job_function', 'industry']),
           unnest([group_job_function_id, job_function_id, industry_id])
    FROM fct_job_postings
), postings AS (
    SELECT CASE WHEN posted_date_key IS NULL THEN 'no_date' WHEN posted_date_key < 20250901 THEN 'before_floor' END AS undated,
           list(kind) AS linked, list(if(e.id IS NULL, '', kind)) AS known, list(if(name IS NULL, '', kind)) AS named
    FROM fct_job_postings JOIN pointers USING (job_id) LEFT JOIN dimension_entries e USING (kind, id)
    GROUP BY job_id, posted_date_key
), lacks AS (
    SELECT undated AS mart_kpis_over_time,
           coalesce(undated, if('industry' IN known, NULL, 'no_industry')) AS mart_industries_analysis,
           coalesce(undated, if('group_job_function' IN known, NULL, 'no_group')) AS mart_job_functions_analysis,
           coalesce(mart_job_functions_analysis, if('job_function' IN known, NULL, 'no_function'),
                    if('skill' IN known, NULL, 'no_skill')) AS mart_skills_deep_dive,
           if('city' IN linked, NULL, 'no_city') AS mart_locations_analysis,
           if('benefit' IN known, NULL, 'no_benefit') AS mart_benefits_analysis,
           coalesce(if('group_job_function' IN named, NULL, 'no_group'), if('industry' IN named, NULL, 'no_industry'),
                    if('skill' IN named, NULL, 'no_skill'), if('city' IN named, NULL, 'no_city')) AS ml_training_dataset
    FROM postings
)
SELECT model_name, coalesce(lack, 'counted') AS outcome, count(*) AS job_postings_count,
       count(*) / (SELECT count(*) FROM postings) AS share
FROM lacks UNPIVOT INCLUDE NULLS (lack FOR model_name IN (COLUMNS(*)))
GROUP BY model_name, lack
