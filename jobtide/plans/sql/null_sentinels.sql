WITH raw AS (SELECT * FROM postings_raw QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1)
SELECT CASE WHEN id IN ('[]', '', 'nan', 'None', 'Unknown', 'N/A', '<NA>') THEN NULL ELSE id END AS id,
  CASE WHEN site IN ('[]', '', 'nan', 'None', 'Unknown', 'N/A', '<NA>') THEN NULL ELSE site END AS site,
  CASE WHEN job_url IN ('[]', '', 'nan', 'None', 'Unknown', 'N/A', '<NA>') THEN NULL ELSE job_url END AS job_url,
  CASE WHEN job_url_direct IN ('[]', '', 'nan', 'None', 'Unknown', 'N/A', '<NA>') THEN NULL ELSE job_url_direct END AS job_url_direct,
  CASE WHEN title IN ('[]', '', 'nan', 'None', 'Unknown', 'N/A', '<NA>') THEN NULL ELSE title END AS title,
  CASE WHEN company IN ('[]', '', 'nan', 'None', 'Unknown', 'N/A', '<NA>') THEN NULL ELSE company END AS company,
  CASE WHEN location IN ('[]', '', 'nan', 'None', 'Unknown', 'N/A', '<NA>') THEN NULL ELSE location END AS location,
  CASE WHEN date_posted IN ('[]', '', 'nan', 'None', 'Unknown', 'N/A', '<NA>') THEN NULL ELSE date_posted END AS date_posted,
  CASE WHEN job_type IN ('[]', '', 'nan', 'None', 'Unknown', 'N/A', '<NA>') THEN NULL ELSE job_type END AS job_type,
  min_amount,
  max_amount,
  is_remote,
  CASE WHEN job_level IN ('[]', '', 'nan', 'None', 'Unknown', 'N/A', '<NA>') THEN NULL ELSE job_level END AS job_level,
  CASE WHEN job_function IN ('[]', '', 'nan', 'None', 'Unknown', 'N/A', '<NA>') THEN NULL ELSE job_function END AS job_function,
  CASE WHEN emails IN ('[]', '', 'nan', 'None', 'Unknown', 'N/A', '<NA>') THEN NULL ELSE emails END AS emails,
  CASE WHEN description IN ('[]', '', 'nan', 'None', 'Unknown', 'N/A', '<NA>') THEN NULL ELSE description END AS description,
  CASE WHEN company_industry IN ('[]', '', 'nan', 'None', 'Unknown', 'N/A', '<NA>') THEN NULL ELSE company_industry END AS company_industry,
  CASE WHEN company_url IN ('[]', '', 'nan', 'None', 'Unknown', 'N/A', '<NA>') THEN NULL ELSE company_url END AS company_url,
  CASE WHEN company_logo IN ('[]', '', 'nan', 'None', 'Unknown', 'N/A', '<NA>') THEN NULL ELSE company_logo END AS company_logo,
  CASE WHEN company_url_direct IN ('[]', '', 'nan', 'None', 'Unknown', 'N/A', '<NA>') THEN NULL ELSE company_url_direct END AS company_url_direct,
  CASE WHEN company_description IN ('[]', '', 'nan', 'None', 'Unknown', 'N/A', '<NA>') THEN NULL ELSE company_description END AS company_description,
  CASE WHEN search_location IN ('[]', '', 'nan', 'None', 'Unknown', 'N/A', '<NA>') THEN NULL ELSE search_location END AS search_location,
  CASE WHEN search_query IN ('[]', '', 'nan', 'None', 'Unknown', 'N/A', '<NA>') THEN NULL ELSE search_query END AS search_query,
  scrape_date,
  run_at,
  seq
FROM raw
