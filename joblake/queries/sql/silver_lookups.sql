SELECT lookup_kind, entry_id, entry_name,
       CASE WHEN lookup_kind = 'benefit' THEN $words(benefit_value) END AS benefit_value, load_date AS last_updated_date
FROM (SELECT * REPLACE ($id(entry_id) AS entry_id) FROM bronze_lookups)
WHERE entry_id IS NOT NULL AND lookup_kind IN ('city', 'benefit', 'industry', 'job_function', 'group_job_function')
QUALIFY row_number() OVER (PARTITION BY lookup_kind, entry_id ORDER BY load_date DESC, row_id DESC) = 1
