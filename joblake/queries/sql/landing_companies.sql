WITH items AS (SELECT * REPLACE ($integer(company_id) AS company_id) FROM crawled_postings)
SELECT crawl_date, company_id, company_name, address
FROM items
WHERE company_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY crawl_date, company_id ORDER BY item_id) = 1
