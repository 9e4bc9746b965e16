SELECT * FROM posting_rows QUALIFY row_number() OVER (PARTITION BY job_id, load_date ORDER BY row_id DESC) = 1
