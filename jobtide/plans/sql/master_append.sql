WITH offered AS (SELECT * FROM postings_raw QUALIFY row_number() OVER (PARTITION BY run_at, id, job_url ORDER BY seq) = 1),
firsts AS (SELECT * FROM offered QUALIFY row_number() OVER (PARTITION BY id, job_url ORDER BY run_at, seq) = 1),
ins AS (SELECT * FROM firsts f WHERE NOT EXISTS (SELECT 1 FROM master_postings m
        WHERE m.id IS NOT DISTINCT FROM f.id AND m.job_url IS NOT DISTINCT FROM f.job_url))
SELECT id, site, job_url, job_url_direct, title, company, location, date_posted, job_type, min_amount, max_amount, is_remote, job_level, job_function, emails, description, company_industry, company_url, company_logo, company_url_direct, company_description, search_location, search_query, scrape_date, run_at, seq, master_seq FROM (SELECT * FROM master_postings UNION ALL BY NAME SELECT * FROM ins)
