WITH expected AS (
    SELECT crawl_date,
           unnest(['job_postings', 'job_timelife', 'companies', 'benefits', 'skills', 'cities', 'industries',
                   'job_functions', 'group_job_functions', 'job_skills', 'job_benefits', 'job_cities'])
               || '.csv' AS file_name,
           unnest([12, 4, 3, 3, 2, 2, 2, 2, 2, 2, 2, 2]) AS width
    FROM (SELECT DISTINCT crawl_date FROM landing_records)
), judged AS (
    SELECT crawl_date, file_name, width,
           CASE WHEN present IS NULL THEN 'missing'
                WHEN count(present) OVER (PARTITION BY crawl_date) < 12 THEN 'blocked' ELSE 'loaded' END AS status
    FROM expected
    LEFT JOIN (SELECT DISTINCT crawl_date, file_name, true AS present FROM landing_records)
        USING (crawl_date, file_name)
)
SELECT j.crawl_date, j.file_name, status,
       count(*) FILTER (len(cells) <= width) AS rows_appended,
       count(*) FILTER (len(cells) > width) AS rows_rejected,
       coalesce(sum(width - list_count(cells)) FILTER (len(cells) <= width), 0)::BIGINT AS null_cells
FROM judged j
LEFT JOIN landing_cells c ON c.crawl_date = j.crawl_date AND c.file_name = if(status = 'loaded', j.file_name, NULL)
GROUP BY ALL
