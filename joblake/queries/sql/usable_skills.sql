WITH listed AS (
    SELECT crawl_date, item_id, job_id, generate_subscripts(skills, 1) AS position, unnest(skills) AS e
    FROM crawled_jobs
)
SELECT crawl_date, item_id, position, job_id, $integer(e.skill_id) AS skill_id, e.skill_name
FROM listed
WHERE skill_id IS NOT NULL AND e.skill_name IS NOT NULL
