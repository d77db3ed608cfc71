WITH u AS (SELECT * FROM postings_raw QUALIFY row_number() OVER (PARTITION BY run_at, job_url ORDER BY seq) = 1),
c AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY run_at, title, company, location ORDER BY seq) = 1),
r AS (SELECT run_at, count(*) AS rows FROM postings_raw GROUP BY run_at),
ru AS (SELECT run_at, count(*) AS after_url FROM u GROUP BY run_at),
rc AS (SELECT run_at, count(*) AS after_content FROM c GROUP BY run_at)
SELECT r.run_at, rows, coalesce(after_url, 0) AS after_url, coalesce(after_content, 0) AS after_content,
       rows - coalesce(after_content, 0) AS removed
FROM r LEFT JOIN ru USING (run_at) LEFT JOIN rc USING (run_at)
