WITH held AS (SELECT *, count(*) OVER (PARTITION BY skill_name) AS total FROM posting_skills)
SELECT a.skill_name AS skill_a, b.skill_name AS skill_b, count(*) AS pair_count, a.total AS count_a, b.total AS count_b,
       count(*) * (SELECT count(DISTINCT job_id) FROM held) / (a.total * b.total) AS lift
FROM held a JOIN held b ON a.job_id = b.job_id AND a.skill_name < b.skill_name
GROUP BY a.skill_name, b.skill_name, a.total, b.total
HAVING count(*) >= 5
