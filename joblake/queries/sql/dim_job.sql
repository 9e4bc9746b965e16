WITH titled AS (SELECT * REPLACE (lower(title) AS title) FROM silver_job_postings)
SELECT job_id, title,
       CASE WHEN regexp_matches(title, 'ceo|cfo|cto|chief (executive|financial|technology) officer')
                 OR regexp_matches(title, 'giám đốc (điều hành|tài chính|công nghệ)') THEN 'C-Level'
            WHEN regexp_matches(title, 'president|chủ tịch') THEN 'President'
            WHEN regexp_matches(title, 'phó giám đốc') THEN 'Deputy Director'
            WHEN regexp_matches(title, 'giám đốc') THEN 'Director'
            WHEN regexp_matches(title, 'deputy manager|phó phòng') THEN 'Deputy Manager'
            WHEN regexp_matches(title, 'head of|manager|trưởng phòng|quản lý|trưởng ban') THEN 'Manager'
            WHEN regexp_matches(title, 'lead|trưởng nhóm|supervisor|giám sát') THEN 'Lead'
            WHEN regexp_matches(title, 'senior|cao cấp|partner') THEN 'Senior'
            WHEN regexp_matches(title, 'specialist|chuyên viên') THEN 'Specialist'
            WHEN regexp_matches(title, 'executive') THEN 'Executive'
            WHEN regexp_matches(title, 'architect|kiến trúc sư|engineer|kỹ sư|bác sĩ|lawyer|luật sư|accountant|kế toán')
                 THEN 'Professional'
            WHEN regexp_matches(title, 'junior|mới ra trường') THEN 'Junior'
            WHEN regexp_matches(title, 'intern|thực tập|trainee') THEN 'Intern'
            ELSE 'Staff' END AS job_level,
       job_description, job_requirement, job_url, last_updated_date
FROM titled
