WITH names AS (
    SELECT load_date, $id(entry_id) AS entry_id, entry_name AS own_name
    FROM bronze_lookups WHERE lookup_kind = 'city'
    QUALIFY row_number() OVER (PARTITION BY load_date, $id(bronze_lookups.entry_id) ORDER BY row_id DESC) = 1
), links AS (
    SELECT DISTINCT load_date, $id(job_id) AS job, $id(city_id) AS entry_id FROM bronze_job_cities
    WHERE $id(job_id) IN (SELECT job_id FROM silver_job_postings)
)
SELECT load_date, count(*) AS link_rows, count(*) FILTER (own_name IS DISTINCT FROM entry_name) AS misplaced_rows,
       misplaced_rows / link_rows AS misplaced_share
FROM links JOIN names USING (load_date, entry_id) JOIN silver_lookups USING (entry_id)
WHERE lookup_kind = 'city' AND own_name IS NOT NULL
GROUP BY load_date
