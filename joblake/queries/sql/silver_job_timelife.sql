SELECT job_id, posted_date, expiry_date, load_date AS last_updated_date
FROM timelife_rows
WHERE job_id IN (SELECT job_id FROM posting_rows)
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY load_date DESC, row_id DESC) = 1
