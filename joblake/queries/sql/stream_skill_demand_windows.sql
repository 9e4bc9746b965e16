WITH starts AS (SELECT job_id, skill_id, load_date - unnest(range(28))::INTEGER AS window_start FROM skill_link_rows)
SELECT window_start, skill_id, window_start + 28 AS window_end, count(DISTINCT job_id) AS job_count
FROM starts WHERE isodow(window_start) = 1 GROUP BY ALL
