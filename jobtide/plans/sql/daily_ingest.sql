WITH daily AS (SELECT * FROM (SELECT * FROM postings_raw QUALIFY row_number() OVER (PARTITION BY run_at, job_url ORDER BY seq) = 1) QUALIFY row_number() OVER (PARTITION BY run_at, title, company, location ORDER BY seq) = 1)
SELECT id, site, job_url, job_url_direct, title, company, location, date_posted, job_type, min_amount, max_amount, is_remote, job_level, job_function, emails, description, company_industry, company_url, company_logo, company_url_direct, company_description, search_location, search_query, scrape_date, run_at, seq FROM daily
