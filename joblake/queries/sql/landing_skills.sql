SELECT crawl_date, skill_id, skill_name
FROM usable_skills
QUALIFY row_number() OVER (PARTITION BY crawl_date, skill_id ORDER BY item_id, position) = 1
