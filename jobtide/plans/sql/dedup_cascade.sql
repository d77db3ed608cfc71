SELECT seq FROM (SELECT * FROM (SELECT * FROM postings_raw QUALIFY row_number() OVER (PARTITION BY job_url ORDER BY run_at, seq) = 1) QUALIFY row_number() OVER (PARTITION BY title, company, location ORDER BY run_at, seq) = 1)
