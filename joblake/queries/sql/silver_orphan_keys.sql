SELECT table_name, kind || '_id' AS column_name, id AS missing_id, count(*) AS child_rows, min(job_id) AS first_job_id
FROM dimension_pointers
WHERE id IS NOT NULL AND NOT found
GROUP BY ALL
