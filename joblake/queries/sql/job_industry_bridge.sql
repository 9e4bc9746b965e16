WITH newest AS (
    SELECT * FROM crawled_jobs
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY crawl_date DESC, item_id DESC) = 1
), listed AS (
    SELECT job_id, generate_subscripts(industries, 1)::INTEGER AS list_position, unnest(industries) AS e FROM newest
)
SELECT job_id, $integer(e.industry_id) AS industry_id, e.industry_name, list_position, list_position = 1 AS is_primary
FROM listed
WHERE industry_id <> 0
QUALIFY row_number() OVER (PARTITION BY job_id, industry_id ORDER BY list_position) = 1
