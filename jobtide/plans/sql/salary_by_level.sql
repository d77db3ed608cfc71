WITH m AS (SELECT job_level, site,
    CASE WHEN min_amount = 0 OR lower(CAST(min_amount AS VARCHAR)) = 'nan' THEN NULL ELSE min_amount END AS min_amount
  FROM master_postings)
SELECT job_level, site, count(*) AS n, quantile_cont(min_amount, 0.5) AS median_min, avg(min_amount) AS mean_min
FROM m WHERE min_amount IS NOT NULL GROUP BY job_level, site
