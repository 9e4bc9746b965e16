WITH gaps AS (
    SELECT job_id, load_date, load_date - lag(load_date) OVER (PARTITION BY job_id ORDER BY load_date) AS gap
    FROM postings_per_load
), spells AS (
    SELECT *, sum(if(gap <= 14, 0, 1)) OVER (PARTITION BY job_id ORDER BY load_date) AS spell FROM gaps
)
SELECT job_id, min(load_date) AS first_seen, max(load_date) AS last_seen, count(*) AS load_count,
       (last_seen - first_seen + 1)::INTEGER AS days_listed
FROM spells GROUP BY job_id, spell
