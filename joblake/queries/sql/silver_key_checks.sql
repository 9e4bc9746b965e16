WITH dimensions(table_name, kind) AS (
    VALUES ('companies', 'company'), ('skills', 'skill'), ('cities', 'city'), ('benefits', 'benefit'),
           ('industries', 'industry'), ('job_functions', 'job_function'), ('group_job_functions', 'group_job_function')
), links(table_name, kind) AS (
    VALUES ('job_skills', 'skill'), ('job_benefits', 'benefit'), ('job_cities', 'city')
), pointing AS (
    SELECT * FROM links
    UNION ALL SELECT 'job_postings', unnest(['company', 'job_function', 'group_job_function', 'industry'])
), results(table_name, check_kind, column_names, violations) AS (
    SELECT 'job_postings', 'primary_key', 'job_id', count(*) - count(DISTINCT job_id) FROM silver_job_postings
    UNION ALL
    SELECT 'job_timelife', 'primary_key', 'job_id', count(*) - count(DISTINCT job_id) FROM silver_job_timelife
    UNION ALL
    SELECT table_name, 'primary_key', kind || '_id',
           (SELECT count(*) - count(DISTINCT id) FROM dimension_entries e WHERE e.kind = d.kind)
    FROM dimensions d
    UNION ALL
    SELECT table_name, 'primary_key', 'job_id,' || kind || '_id',
           (SELECT count(*) FROM silver_bridges WHERE link_kind = kind AND linked_id IS NULL)
    FROM links
    UNION ALL
    SELECT 'job_timelife', 'foreign_key', 'job_id', count(*)
    FROM silver_job_timelife ANTI JOIN silver_job_postings USING (job_id)
    UNION ALL
    SELECT table_name, 'foreign_key', 'job_id',
           (SELECT count(*) FROM silver_bridges ANTI JOIN silver_job_postings USING (job_id) WHERE link_kind = kind)
    FROM links
    UNION ALL
    SELECT table_name, 'foreign_key', kind || '_id',
           (SELECT count(id) FROM dimension_pointers p WHERE p.kind = t.kind AND NOT found)
    FROM pointing t
)
SELECT *, violations = 0 AS passed FROM results
