WITH documents AS (
    SELECT file_id, CASE WHEN json_valid(json_text) THEN json_extract(json_text, '$.data[*]') END AS entries
    FROM group_taxonomy
), entries AS (
    SELECT file_id, generate_subscripts(entries, 1) AS position, unnest(entries) AS entry FROM documents
)
SELECT entry ->> '$.attributes.groupJobFunctionId' AS group_job_function_id,
       entry ->> '$.attributes.groupJobFunctionName' AS group_job_function_name
FROM entries
WHERE group_job_function_id NOT IN ('', '0')
QUALIFY row_number() OVER (PARTITION BY group_job_function_id ORDER BY file_id, position) = 1
