SELECT 'id' AS column_name, CAST(id AS VARCHAR) AS value, count(*) AS rows FROM master_postings WHERE id IS NOT NULL GROUP BY id
UNION ALL SELECT 'site' AS column_name, CAST(site AS VARCHAR) AS value, count(*) AS rows FROM master_postings WHERE site IS NOT NULL GROUP BY site
UNION ALL SELECT 'job_url' AS column_name, CAST(job_url AS VARCHAR) AS value, count(*) AS rows FROM master_postings WHERE job_url IS NOT NULL GROUP BY job_url
UNION ALL SELECT 'job_url_direct' AS column_name, CAST(job_url_direct AS VARCHAR) AS value, count(*) AS rows FROM master_postings WHERE job_url_direct IS NOT NULL GROUP BY job_url_direct
UNION ALL SELECT 'title' AS column_name, CAST(title AS VARCHAR) AS value, count(*) AS rows FROM master_postings WHERE title IS NOT NULL GROUP BY title
UNION ALL SELECT 'company' AS column_name, CAST(company AS VARCHAR) AS value, count(*) AS rows FROM master_postings WHERE company IS NOT NULL GROUP BY company
UNION ALL SELECT 'location' AS column_name, CAST(location AS VARCHAR) AS value, count(*) AS rows FROM master_postings WHERE location IS NOT NULL GROUP BY location
UNION ALL SELECT 'date_posted' AS column_name, CAST(date_posted AS VARCHAR) AS value, count(*) AS rows FROM master_postings WHERE date_posted IS NOT NULL GROUP BY date_posted
UNION ALL SELECT 'job_type' AS column_name, CAST(job_type AS VARCHAR) AS value, count(*) AS rows FROM master_postings WHERE job_type IS NOT NULL GROUP BY job_type
UNION ALL SELECT 'is_remote' AS column_name, CAST(is_remote AS VARCHAR) AS value, count(*) AS rows FROM master_postings WHERE is_remote IS NOT NULL GROUP BY is_remote
UNION ALL SELECT 'job_level' AS column_name, CAST(job_level AS VARCHAR) AS value, count(*) AS rows FROM master_postings WHERE job_level IS NOT NULL GROUP BY job_level
UNION ALL SELECT 'job_function' AS column_name, CAST(job_function AS VARCHAR) AS value, count(*) AS rows FROM master_postings WHERE job_function IS NOT NULL GROUP BY job_function
UNION ALL SELECT 'description' AS column_name, CAST(description AS VARCHAR) AS value, count(*) AS rows FROM master_postings WHERE description IS NOT NULL GROUP BY description
UNION ALL SELECT 'company_industry' AS column_name, CAST(company_industry AS VARCHAR) AS value, count(*) AS rows FROM master_postings WHERE company_industry IS NOT NULL GROUP BY company_industry
UNION ALL SELECT 'company_url' AS column_name, CAST(company_url AS VARCHAR) AS value, count(*) AS rows FROM master_postings WHERE company_url IS NOT NULL GROUP BY company_url
UNION ALL SELECT 'company_description' AS column_name, CAST(company_description AS VARCHAR) AS value, count(*) AS rows FROM master_postings WHERE company_description IS NOT NULL GROUP BY company_description
UNION ALL SELECT 'search_location' AS column_name, CAST(search_location AS VARCHAR) AS value, count(*) AS rows FROM master_postings WHERE search_location IS NOT NULL GROUP BY search_location
UNION ALL SELECT 'search_query' AS column_name, CAST(search_query AS VARCHAR) AS value, count(*) AS rows FROM master_postings WHERE search_query IS NOT NULL GROUP BY search_query
