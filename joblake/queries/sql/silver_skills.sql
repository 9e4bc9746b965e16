SELECT skill_id, $words(skill_name) AS skill_name, load_date AS last_updated_date
FROM (SELECT * REPLACE ($id(skill_id) AS skill_id) FROM bronze_skills)
WHERE skill_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY skill_id ORDER BY load_date DESC, row_id DESC) = 1
