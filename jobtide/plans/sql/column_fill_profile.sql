WITH c AS (SELECT CASE WHEN id IN ('[]', '', 'nan', 'None', 'Unknown', 'N/A', '<NA>') THEN NULL ELSE id END AS id, CASE WHEN site IN ('[]', '', 'nan', 'None', 'Unknown', 'N/A', '<NA>') THEN NULL ELSE site END AS site, CASE WHEN job_url IN ('[]', '', 'nan', 'None', 'Unknown', 'N/A', '<NA>') THEN NULL ELSE job_url END AS job_url, CASE WHEN job_url_direct IN ('[]', '', 'nan', 'None', 'Unknown', 'N/A', '<NA>') THEN NULL ELSE job_url_direct END AS job_url_direct, CASE WHEN title IN ('[]', '', 'nan', 'None', 'Unknown', 'N/A', '<NA>') THEN NULL ELSE title END AS title, CASE WHEN company IN ('[]', '', 'nan', 'None', 'Unknown', 'N/A', '<NA>') THEN NULL ELSE company END AS company, CASE WHEN location IN ('[]', '', 'nan', 'None', 'Unknown', 'N/A', '<NA>') THEN NULL ELSE location END AS location, CASE WHEN date_posted IN ('[]', '', 'nan', 'None', 'Unknown', 'N/A', '<NA>') THEN NULL ELSE date_posted END AS date_posted, CASE WHEN job_type IN ('[]', '', 'nan', 'None', 'Unknown', 'N/A', '<NA>') THEN NULL ELSE job_type END AS job_type, CASE WHEN min_amount = 0 OR lower(CAST(min_amount AS VARCHAR)) = 'nan' THEN NULL ELSE min_amount END AS min_amount, CASE WHEN max_amount = 0 OR lower(CAST(max_amount AS VARCHAR)) = 'nan' THEN NULL ELSE max_amount END AS max_amount, is_remote, CASE WHEN job_level IN ('[]', '', 'nan', 'None', 'Unknown', 'N/A', '<NA>') THEN NULL ELSE job_level END AS job_level, CASE WHEN job_function IN ('[]', '', 'nan', 'None', 'Unknown', 'N/A', '<NA>') THEN NULL ELSE job_function END AS job_function, CASE WHEN description IN ('[]', '', 'nan', 'None', 'Unknown', 'N/A', '<NA>') THEN NULL ELSE description END AS description, CASE WHEN company_industry IN ('[]', '', 'nan', 'None', 'Unknown', 'N/A', '<NA>') THEN NULL ELSE company_industry END AS company_industry, CASE WHEN company_url IN ('[]', '', 'nan', 'None', 'Unknown', 'N/A', '<NA>') THEN NULL ELSE company_url END AS company_url, CASE WHEN company_description IN ('[]', '', 'nan', 'None', 'Unknown', 'N/A', '<NA>') THEN NULL ELSE company_description END AS company_description, CASE WHEN search_location IN ('[]', '', 'nan', 'None', 'Unknown', 'N/A', '<NA>') THEN NULL ELSE search_location END AS search_location, CASE WHEN search_query IN ('[]', '', 'nan', 'None', 'Unknown', 'N/A', '<NA>') THEN NULL ELSE search_query END AS search_query, master_seq FROM master_postings),
n AS (SELECT count(*) AS rows FROM c),
f AS (SELECT 'id' AS column_name, count(id) AS non_null FROM c
  UNION ALL SELECT 'site' AS column_name, count(site) AS non_null FROM c
  UNION ALL SELECT 'job_url' AS column_name, count(job_url) AS non_null FROM c
  UNION ALL SELECT 'job_url_direct' AS column_name, count(job_url_direct) AS non_null FROM c
  UNION ALL SELECT 'title' AS column_name, count(title) AS non_null FROM c
  UNION ALL SELECT 'company' AS column_name, count(company) AS non_null FROM c
  UNION ALL SELECT 'location' AS column_name, count(location) AS non_null FROM c
  UNION ALL SELECT 'date_posted' AS column_name, count(date_posted) AS non_null FROM c
  UNION ALL SELECT 'job_type' AS column_name, count(job_type) AS non_null FROM c
  UNION ALL SELECT 'min_amount' AS column_name, count(min_amount) AS non_null FROM c
  UNION ALL SELECT 'max_amount' AS column_name, count(max_amount) AS non_null FROM c
  UNION ALL SELECT 'is_remote' AS column_name, count(is_remote) AS non_null FROM c
  UNION ALL SELECT 'job_level' AS column_name, count(job_level) AS non_null FROM c
  UNION ALL SELECT 'job_function' AS column_name, count(job_function) AS non_null FROM c
  UNION ALL SELECT 'description' AS column_name, count(description) AS non_null FROM c
  UNION ALL SELECT 'company_industry' AS column_name, count(company_industry) AS non_null FROM c
  UNION ALL SELECT 'company_url' AS column_name, count(company_url) AS non_null FROM c
  UNION ALL SELECT 'company_description' AS column_name, count(company_description) AS non_null FROM c
  UNION ALL SELECT 'search_location' AS column_name, count(search_location) AS non_null FROM c
  UNION ALL SELECT 'search_query' AS column_name, count(search_query) AS non_null FROM c
  UNION ALL SELECT 'master_seq' AS column_name, count(master_seq) AS non_null FROM c)
SELECT column_name, non_null, rows, non_null >= 0.2 * rows AS kept,
  CASE WHEN non_null = 0 THEN 'empty' WHEN non_null < 0.2 * rows THEN 'sparse' END AS reason FROM f, n
