WITH loads AS (
    SELECT table_name, load_date, count(*) AS row_count,
           count(*) FILTER (id IS NULL OR second_id IS NULL) AS bad_key_rows,
           count(DISTINCT id || ' ' || second_id) AS distinct_keys
    FROM bronze_keys GROUP BY ALL
)
SELECT *, row_count - bad_key_rows - distinct_keys AS repeated_rows,
       coalesce(distinct_keys < lag(distinct_keys) OVER (PARTITION BY table_name ORDER BY load_date) / 2, false)
           AS is_thin
FROM loads
