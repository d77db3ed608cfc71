SELECT id, site, job_url, job_url_direct, title, company, location, date_posted, job_type, min_amount, max_amount, is_remote, job_level, job_function, emails, description, company_industry, company_url, company_logo, company_url_direct, company_description, search_location, search_query, scrape_date, run_at, seq, master_seq, source, source_rank FROM (
  SELECT *, 'master' AS source, 0 AS source_rank FROM master_postings
  UNION ALL BY NAME SELECT *, 'new' AS source, 1 AS source_rank FROM postings_raw)
