WITH counts AS (
    SELECT table_name, (arrived_at::DATE - load_date)::INTEGER AS delay_days,
           count(*) AS row_count, count(DISTINCT load_date) AS load_count
    FROM bronze_arrivals GROUP BY ALL
)
SELECT c.*, sum(t.row_count * (t.delay_days > c.delay_days)::INTEGER)::BIGINT AS rows_missed,
       sum(t.row_count * (t.delay_days <= c.delay_days)::INTEGER) / sum(t.row_count) AS covered_share
FROM counts c LEFT JOIN counts t ON t.table_name = c.table_name AND t.delay_days IS NOT NULL
GROUP BY ALL
