WITH bronze(source, day) AS (
    SELECT replace(table_name, 'bronze_', ''), load_date FROM bronze_keys
    UNION ALL SELECT regexp_replace(lookup_kind, 'y$', 'ie') || 's', load_date FROM bronze_lookups
), silver(source, day) AS (
    SELECT 'job_postings', last_updated_date FROM silver_job_postings
    UNION ALL SELECT 'job_timelife', last_updated_date FROM silver_job_timelife
    UNION ALL SELECT 'companies', last_updated_date FROM silver_companies
    UNION ALL SELECT 'skills', last_updated_date FROM silver_skills
    UNION ALL SELECT regexp_replace(lookup_kind, 'y$', 'ie') || 's', last_updated_date FROM silver_lookups
), named AS (
    SELECT *, if(table_name IN ('job_skills', 'job_benefits', 'job_cities'), 'bridge_', '') || table_name AS name
    FROM silver_rebuild
)
SELECT 'bronze' AS layer, 'bronze_' || name AS table_name, rows_read AS row_count,
       (SELECT max(day) FROM bronze WHERE source = named.table_name) AS newest_date
FROM named
UNION ALL
SELECT 'silver', 'silver_' || name, rows_written, (SELECT max(day) FROM silver WHERE source = table_name) FROM named
UNION ALL
SELECT 'gold', model_name, row_count,
       (SELECT max(day) FROM silver WHERE 'dim_' || replace(source, '_postings', '') = model_name)
FROM gold_build
