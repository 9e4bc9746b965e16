WITH files AS (
    SELECT crawl_date, file_name, count(*) FILTER (record_no <> 0 AND csv_text <> '') AS records_landed,
           crawl_date IN (SELECT crawl_date FROM bronze_load WHERE status = 'loaded') AS deleted
    FROM landing_records GROUP BY crawl_date, file_name
)
SELECT files.*, if(deleted, 0, records_landed) AS records_left,
       coalesce(rows_appended, 0) AS rows_in_bronze, coalesce(rows_rejected, 0) AS rows_quarantined
FROM files LEFT JOIN bronze_load USING (crawl_date, file_name)
