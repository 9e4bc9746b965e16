WITH listed AS (
    SELECT crawl_date, item_id, job_id, generate_subscripts(benefits, 1) AS position, unnest(benefits) AS e
    FROM crawled_jobs
)
SELECT crawl_date, item_id, position, job_id, $integer(e.benefit_id) AS benefit_id,
       coalesce(nullif(e.benefit_name_vi, ''), e.benefit_name) AS benefit_name,
       regexp_replace(coalesce(e.benefit_value, ''), '[\r\n]+', ' ', 'g') AS one_line
FROM listed
WHERE benefit_id IS NOT NULL
