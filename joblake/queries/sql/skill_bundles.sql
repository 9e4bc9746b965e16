WITH held AS (
    SELECT *, (SELECT count(DISTINCT job_id) FROM posting_skills) AS postings FROM posting_skills
), two AS (
    SELECT b.*, a.skill_name || ', ' || b.skill_name AS bundle, 2 AS bundle_size
    FROM held a JOIN held b ON a.job_id = b.job_id AND a.skill_name < b.skill_name
    QUALIFY count(*) OVER (PARTITION BY a.skill_name, b.skill_name) >= 5
), three AS (
    SELECT b.*, a.bundle || ', ' || b.skill_name AS bundle, 3 AS bundle_size
    FROM two a JOIN held b ON a.job_id = b.job_id AND a.skill_name < b.skill_name
    QUALIFY count(*) OVER (PARTITION BY a.bundle, b.skill_name) >= 5
), four AS (
    SELECT b.*, a.bundle || ', ' || b.skill_name AS bundle, 4 AS bundle_size
    FROM three a JOIN held b ON a.job_id = b.job_id AND a.skill_name < b.skill_name
)
SELECT bundle, bundle_size, count(*) AS job_postings_count, count(*) / postings AS support
FROM (FROM two UNION ALL FROM three UNION ALL FROM four)
GROUP BY bundle, bundle_size, postings
HAVING count(*) >= 5 AND count(*) * 5000 >= postings
