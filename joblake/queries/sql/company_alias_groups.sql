WITH RECURSIVE names AS (
    SELECT DISTINCT $id(company_id) AS id, nullif($words(company_name), '') AS name FROM bronze_companies
    WHERE id IS NOT NULL
), reached(company_id, id) AS (
    SELECT id, id FROM names
    UNION
    SELECT company_id, other.id FROM reached JOIN names own USING (id) JOIN names other ON other.name = own.name
), members AS (
    SELECT company_id, min(id) AS employer_id,
           (SELECT count(*) FROM silver_job_postings p WHERE p.company_id = r.company_id) AS postings
    FROM reached r GROUP BY company_id
)
SELECT company_id, employer_id, count(*) OVER employer AS member_count,
       (sum(postings) OVER employer)::BIGINT AS employer_postings
FROM members
WINDOW employer AS (PARTITION BY employer_id)
