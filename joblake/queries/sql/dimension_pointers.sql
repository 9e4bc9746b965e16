-- Every dimension key held by a posting or a link, with the entry that it finds.
WITH pointers(table_name, kind, job_id, id) AS (
    SELECT 'job_postings', unnest(['company', 'job_function', 'group_job_function', 'industry']), job_id,
           unnest([company_id, job_function_id, group_job_function_id, industry_id])
    FROM silver_job_postings
    UNION ALL
    SELECT if(link_kind = 'city', 'job_cities', 'job_' || link_kind || 's'), link_kind, job_id, linked_id
    FROM silver_bridges
)
SELECT p.*, e.id IS NOT NULL AS found, e.name
FROM pointers p LEFT JOIN dimension_entries e ON e.kind = p.kind AND e.id = p.id
