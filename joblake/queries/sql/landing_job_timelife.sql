SELECT crawl_date, job_id, $iso_key(created_on) AS created_on_date_key,
       $iso_key(approved_on) AS approved_on_date_key, $iso_key(expired_on) AS expired_on_date_key
FROM crawled_jobs
QUALIFY row_number() OVER (PARTITION BY crawl_date, job_id ORDER BY item_id) = 1
