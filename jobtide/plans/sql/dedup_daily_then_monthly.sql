WITH daily AS (SELECT * FROM (SELECT * FROM postings_raw QUALIFY row_number() OVER (PARTITION BY run_at, job_url ORDER BY seq) = 1) QUALIFY row_number() OVER (PARTITION BY run_at, title, company, location ORDER BY seq) = 1),
m AS (SELECT *, strftime(scrape_date, '%Y-%m') AS month FROM daily)
SELECT seq, month FROM (SELECT * FROM (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY month, job_url ORDER BY run_at, seq) = 1) QUALIFY row_number() OVER (PARTITION BY month, title, company, location ORDER BY run_at, seq) = 1)
