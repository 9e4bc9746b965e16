WITH listed AS (
    SELECT page_id, crawl_date, group_id, generate_subscripts(postings, 1) - 1 AS item_no, unnest(postings) AS p
    FROM page_contents
)
SELECT page_id, item_no::INTEGER AS item_no, crawl_date,
       p ->> 'jobId' AS job_id, p ->> 'jobTitle' AS title,
       p ->> 'createdOn' AS created_on, p ->> 'approvedOn' AS approved_on, p ->> 'expiredOn' AS expired_on,
       p ->> 'address' AS address, p ->> 'jobDescription' AS job_description, p ->> 'jobRequirement' AS job_requirement,
       p ->> 'salaryMax' AS salary_max, p ->> 'salaryMin' AS salary_min, p ->> 'salaryCurrency' AS salary_currency,
       p ->> 'companyId' AS company_id, p ->> 'companyName' AS company_name, p ->> 'jobUrl' AS job_url,
       [CASE WHEN json_type(e) = 'OBJECT'
             THEN {'working_location_id': e ->> 'workingLocationId', 'city_name': e ->> 'cityName'} END
        FOR e IN json_extract(p, '$.workingLocations[*]')] AS working_locations,
       [CASE WHEN json_type(e) = 'OBJECT' THEN {'skill_id': e ->> 'skillId', 'skill_name': e ->> 'skillName'} END
        FOR e IN json_extract(p, '$.skills[*]')] AS skills,
       [CASE WHEN json_type(e) = 'OBJECT'
             THEN {'benefit_id': e ->> 'benefitId', 'benefit_name_vi': e ->> 'benefitNameVI',
                   'benefit_name': e ->> 'benefitName', 'benefit_value': e ->> 'benefitValue'} END
        FOR e IN json_extract(p, '$.benefits[*]')] AS benefits,
       [CASE WHEN json_type(e) = 'OBJECT'
             THEN {'industry_id': e ->> 'industryV3Id', 'industry_name': e ->> 'industryV3Name'} END
        FOR e IN json_extract(p, '$.industriesV3[*]')] AS industries,
       CASE WHEN json_type(p, '$.jobFunctionsV3') = 'OBJECT'
            THEN {'job_function_id': p ->> '$.jobFunctionsV3.jobFunctionV3Id',
                  'job_function_name': p ->> '$.jobFunctionsV3.jobFunctionV3Name'} END AS job_function,
       group_job_function_id, group_job_function_name
FROM listed JOIN read_group_taxonomy ON group_id = group_job_function_id
