WITH kinds(table_name, source) AS (
    VALUES ('job_postings', 'bronze_job_postings'), ('job_timelife', 'bronze_job_timelife'),
           ('companies', 'bronze_companies'), ('skills', 'bronze_skills'), ('cities', 'city'), ('benefits', 'benefit'),
           ('industries', 'industry'), ('job_functions', 'job_function'), ('group_job_functions', 'group_job_function'),
           ('job_skills', 'bronze_job_skills'), ('job_benefits', 'bronze_job_benefits'),
           ('job_cities', 'bronze_job_cities')
), sizes(source, rows_read, rows_written) AS (
    SELECT table_name, row_count, if(fate = 'kept', row_count, 0) FROM bronze_row_accounting
    UNION ALL SELECT lookup_kind, 1, 0 FROM bronze_lookups
    UNION ALL SELECT lookup_kind, 0, 1 FROM silver_lookups
)
SELECT table_name, coalesce(sum(rows_read), 0)::BIGINT AS rows_read,
       coalesce(sum(rows_written), 0)::BIGINT AS rows_written,
       (SELECT count(*) FROM silver_key_checks c WHERE c.table_name = k.table_name AND NOT passed) AS failed_checks
FROM kinds k LEFT JOIN sizes USING (source)
GROUP BY table_name
