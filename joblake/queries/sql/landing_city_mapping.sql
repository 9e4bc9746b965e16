SELECT crawl_date, api_city_id, arg_min(city_id, appearance) AS city_id
FROM usable_locations JOIN landing_cities USING (crawl_date, city_name)
GROUP BY ALL
