WITH texts AS (
    SELECT job_id, string_split(job_requirement, ' ') AS words FROM silver_job_postings
), positions AS (
    SELECT job_id, generate_subscripts(words, 1) AS start, unnest(words) AS word FROM texts
), names AS (
    SELECT DISTINCT skill_name, string_split(skill_name, ' ') AS parts FROM silver_skills WHERE skill_name <> ''
), mentions AS (
    SELECT job_id, skill_name, count(*) AS mention_count
    FROM positions JOIN names ON word = parts[1] JOIN texts USING (job_id)
    WHERE words[start : start + len(parts) - 1] = parts
    GROUP BY ALL
)
SELECT * FROM mentions ANTI JOIN posting_skills USING (job_id, skill_name)
