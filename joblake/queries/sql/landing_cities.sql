SELECT crawl_date, city_name, row_number() OVER (PARTITION BY crawl_date ORDER BY min(appearance)) AS city_id
FROM usable_locations
GROUP BY crawl_date, city_name
