WITH sizes(model_name, row_count) AS (
    SELECT 'dim_date', count(*) FROM dim_date_with_postings
    UNION ALL SELECT 'dim_job', count(*) FROM dim_job
    UNION ALL SELECT 'ml_training_dataset', count(*) FROM ml_training_dataset
    UNION ALL SELECT mart_name, row_count FROM export_marts
    UNION ALL
    SELECT if(table_name IN ('job_postings', 'job_skills', 'job_benefits', 'job_cities'), 'fct_', 'dim_') || table_name,
           rows_written
    FROM silver_rebuild WHERE table_name <> 'job_timelife'
), facts_read(model_name, facts) AS (
    VALUES ('mart_kpis_over_time', ['fct_job_postings']), ('mart_industries_analysis', ['fct_job_postings']),
           ('mart_job_functions_analysis', ['fct_job_postings']), ('mart_benefits_analysis', ['fct_job_benefits']),
           ('mart_skills_deep_dive', ['fct_job_postings', 'fct_job_skills']),
           ('mart_locations_analysis', ['fct_job_postings', 'fct_job_cities']),
           ('ml_training_dataset', ['fct_job_postings', 'fct_job_skills', 'fct_job_cities', 'fct_job_benefits'])
), failed AS (
    SELECT model_name AS failed_model FROM gold_schema_tests WHERE NOT passed
)
SELECT model_name, row_count, (SELECT count(*) FROM failed WHERE failed_model = model_name) AS failed_tests,
       EXISTS (SELECT 1 FROM failed WHERE list_contains(facts, failed_model)) AS blocked
FROM sizes LEFT JOIN facts_read USING (model_name)
