SELECT seq FROM postings_raw QUALIFY row_number() OVER (PARTITION BY job_url ORDER BY run_at, seq) = 1
