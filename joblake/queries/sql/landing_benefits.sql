SELECT crawl_date, benefit_id, benefit_name, $trim(one_line) AS benefit_value
FROM usable_benefits
QUALIFY row_number() OVER (PARTITION BY crawl_date, benefit_id ORDER BY item_id, position) = 1
