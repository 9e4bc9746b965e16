WITH numbers AS (
    SELECT crawl_date, group_id, page_no, count(*) AS copies, count(postings) AS readable,
           coalesce(sum(len(postings)), 0) AS listed, coalesce(bool_or(len(postings) < 50), false) AS short
    FROM page_contents GROUP BY ALL
), listed AS (
    SELECT crawl_date, group_id, unnest(postings) ->> 'jobId' AS job_id FROM page_contents
), jobs AS (
    SELECT crawl_date, group_id, count(DISTINCT $integer(job_id)) AS jobs FROM listed GROUP BY ALL
)
SELECT crawl_date, group_id, sum(copies)::BIGINT AS page_count, sum(copies - readable)::BIGINT AS unreadable_pages,
       count(*) FILTER (readable = 0) AS lost_pages, sum(listed)::BIGINT AS posting_count,
       coalesce(max(jobs), 0) AS distinct_jobs, min(readable) > 0 AND arg_max(short, page_no) AS finished
FROM numbers LEFT JOIN jobs USING (crawl_date, group_id)
GROUP BY crawl_date, group_id
