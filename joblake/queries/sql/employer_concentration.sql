WITH shares AS (
    SELECT month_key, industry_id, company_id, count(*) AS postings,
           count(*) / sum(count(*)) OVER (PARTITION BY month_key, industry_id) AS share
    FROM monthly_facts
    WHERE month_key >= 202509 AND industry_id IS NOT NULL AND company_id IS NOT NULL
    GROUP BY month_key, industry_id, company_id
)
SELECT month_key, industry_id, sum(postings)::BIGINT AS job_postings_count, count(*) AS company_count,
       first(company_id ORDER BY postings DESC, company_id) AS top_company_id, max(share) AS top_share,
       sum(share * share) AS concentration
FROM shares GROUP BY ALL
