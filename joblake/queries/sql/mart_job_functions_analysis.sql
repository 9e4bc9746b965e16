SELECT * EXCLUDE (kind) RENAME (name AS group_job_function_name)
FROM kpis_by_any_dimension WHERE kind = 'group_job_function'
