SELECT seq FROM postings_raw QUALIFY row_number() OVER (PARTITION BY title, company, location ORDER BY run_at, seq) = 1
