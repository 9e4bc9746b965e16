WITH fates AS (
    SELECT table_name,
           CASE WHEN id IS NULL THEN 'bad_key'
                WHEN table_name LIKE 'bronze_job%' AND id NOT IN (SELECT job_id FROM posting_rows) THEN 'no_parent'
                WHEN row_number() OVER (PARTITION BY table_name, id, second_id) = 1 THEN 'kept'
                ELSE 'superseded' END AS fate
    FROM bronze_keys
)
SELECT table_name, fate, count(*) AS row_count FROM fates GROUP BY ALL
