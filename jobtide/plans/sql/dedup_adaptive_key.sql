WITH per_file AS (SELECT * FROM postings_raw QUALIFY row_number() OVER (PARTITION BY run_at, id, job_url ORDER BY seq) = 1)
SELECT seq FROM per_file QUALIFY row_number() OVER (PARTITION BY id, job_url ORDER BY run_at, seq) = 1
