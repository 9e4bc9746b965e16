SELECT DISTINCT crawl_date, job_id, city_id FROM usable_locations JOIN landing_cities USING (crawl_date, city_name)
