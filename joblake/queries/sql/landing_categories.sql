WITH offered(crawl_date, item_id, lookup_kind, id, entry_name) AS (
    SELECT crawl_date, item_id, 'industry', industries[1].industry_id, industries[1].industry_name FROM crawled_postings
    UNION ALL
    SELECT crawl_date, item_id, 'job_function', job_function.* FROM crawled_postings
    UNION ALL
    SELECT crawl_date, item_id, 'group_job_function', group_job_function.* FROM crawled_postings
)
SELECT crawl_date, lookup_kind, $integer(id) AS entry_id, entry_name
FROM offered
WHERE entry_id IS NOT NULL AND entry_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY crawl_date, lookup_kind, entry_id ORDER BY item_id) = 1
