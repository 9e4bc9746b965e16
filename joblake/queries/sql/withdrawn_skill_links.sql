WITH pairs AS (
    SELECT job_id, skill_id, min(load_date) AS first_seen, max(load_date) AS last_seen
    FROM skill_link_rows WHERE job_id IN (SELECT job_id FROM posting_rows) GROUP BY ALL
)
SELECT pairs.*, min(later.load_date) AS withdrawn_on
FROM pairs JOIN (SELECT DISTINCT job_id, load_date FROM skill_link_rows) later
    ON later.job_id = pairs.job_id AND later.load_date > last_seen
GROUP BY ALL
