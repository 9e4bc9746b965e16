-- Each search page with its postings as JSON; null if the page is unreadable.
SELECT page_id, crawl_date, group_id, page_no,
       CASE WHEN NOT coalesce(json_valid(response_text), false) THEN NULL
            WHEN json_type(response_text) = 'OBJECT'
                 AND coalesce(json_type(response_text, '$.data'), 'NULL') IN ('ARRAY', 'NULL')
            THEN json_extract(response_text, '$.data[*]') END AS postings
FROM search_pages
