SELECT company_id, company_name, load_date AS last_updated_date
FROM (SELECT * REPLACE ($id(company_id) AS company_id) FROM bronze_companies)
WHERE company_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY load_date DESC, row_id DESC) = 1
