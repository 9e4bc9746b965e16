-- The data records of the landing files, split into cells, with missing-value words as nulls.
WITH split AS (
    SELECT *, regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS written
    FROM landing_records WHERE record_no <> 0 AND csv_text <> ''
), unquoted AS (
    SELECT *, [CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END FOR cell IN written] AS texts
    FROM split
)
SELECT record_id, crawl_date, file_name,
       [CASE WHEN cell NOT IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN',
                               'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN cell END
        FOR cell IN texts] AS cells
FROM unquoted
