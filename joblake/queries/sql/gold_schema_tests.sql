WITH keys(model_name, column_name, kind) AS (
    VALUES ('dim_date', 'date_key', 'date'), ('dim_job', 'job_id', 'job'), ('dim_companies', 'company_id', 'company'),
           ('dim_cities', 'city_id', 'city'), ('dim_skills', 'skill_id', 'skill'),
           ('dim_benefits', 'benefit_id', 'benefit'),
           ('dim_industries', 'industry_id', 'industry'), ('dim_job_functions', 'job_function_id', 'job_function'),
           ('dim_group_job_functions', 'group_job_function_id', 'group_job_function')
), pointing(model_name, column_name, kind) AS (
    VALUES ('fct_job_postings', 'job_id', 'job'), ('fct_job_postings', 'posted_date_key', 'date'),
           ('fct_job_postings', 'company_id', 'company'), ('fct_job_postings', 'industry_id', 'industry'),
           ('fct_job_postings', 'job_function_id', 'job_function'),
           ('fct_job_postings', 'group_job_function_id', 'group_job_function'),
           ('fct_job_skills', 'job_id', 'job'), ('fct_job_skills', 'skill_id', 'skill'),
           ('fct_job_benefits', 'job_id', 'job'), ('fct_job_benefits', 'benefit_id', 'benefit'),
           ('fct_job_cities', 'job_id', 'job'), ('fct_job_cities', 'city_id', 'city')
), held AS (
    SELECT kind, id, count(*) AS copies
    FROM (SELECT kind, id FROM dimension_entries
          UNION ALL SELECT 'job', job_id FROM dim_job
          UNION ALL SELECT 'date', date_key FROM dim_date_with_postings)
    GROUP BY ALL
), used(model_name, kind, id) AS (
    SELECT 'fct_' || table_name, kind, id FROM dimension_pointers
    UNION ALL SELECT 'fct_' || table_name, 'job', job_id FROM dimension_pointers WHERE table_name <> 'job_postings'
    UNION ALL
    SELECT 'fct_job_postings', unnest(['job', 'date']), unnest([job_id, posted_date_key]) FROM fct_job_postings
), results(model_name, column_name, test_name, failures) AS (
    SELECT model_name, column_name, 'unique', count(id) FILTER (copies > 1)
    FROM keys LEFT JOIN held USING (kind) GROUP BY ALL
    UNION ALL
    SELECT model_name, column_name, 'not_null', coalesce(max(copies) FILTER (id IS NULL), 0)
    FROM keys LEFT JOIN held USING (kind) GROUP BY ALL
    UNION ALL
    SELECT model_name, column_name, 'relationships', count(id)
    FROM pointing LEFT JOIN (SELECT * FROM used ANTI JOIN held USING (kind, id)) USING (model_name, kind) GROUP BY ALL
)
SELECT *, failures = 0 AS passed FROM results
