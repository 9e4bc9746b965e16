WITH listed AS (
    SELECT crawl_date, item_id, job_id, generate_subscripts(working_locations, 1) AS position,
           unnest(working_locations) AS e
    FROM crawled_jobs
)
SELECT crawl_date, job_id, $integer(e.working_location_id) AS api_city_id, $trim(e.city_name) AS city_name,
       row_number() OVER (ORDER BY item_id, position) AS appearance
FROM listed
WHERE api_city_id <> 0 AND e.city_name <> ''
