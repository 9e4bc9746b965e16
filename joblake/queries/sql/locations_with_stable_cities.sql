WITH names AS (
    SELECT load_date, $id(entry_id) AS city_id, entry_name AS city_name
    FROM bronze_lookups WHERE lookup_kind = 'city'
    QUALIFY row_number() OVER (PARTITION BY load_date, city_id ORDER BY row_id DESC) = 1
), links AS (
    SELECT load_date, $id(job_id) AS job_id, $id(city_id) AS city_id FROM bronze_job_cities
)
SELECT calendar_year, month_number, city_name, count(DISTINCT job_id) AS job_postings_count
FROM links JOIN monthly_facts USING (job_id) LEFT JOIN names USING (load_date, city_id)
GROUP BY ALL
