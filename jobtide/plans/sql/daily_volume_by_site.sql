WITH daily AS (SELECT * FROM (SELECT * FROM postings_raw QUALIFY row_number() OVER (PARTITION BY run_at, job_url ORDER BY seq) = 1) QUALIFY row_number() OVER (PARTITION BY run_at, title, company, location ORDER BY seq) = 1),
c AS (SELECT scrape_date, site, count(*) AS collected FROM postings_raw GROUP BY ALL),
k AS (SELECT scrape_date, site, count(*) AS kept FROM daily GROUP BY ALL)
SELECT c.scrape_date, c.site, collected, coalesce(kept, 0) AS kept FROM c LEFT JOIN k
  ON c.scrape_date = k.scrape_date AND c.site IS NOT DISTINCT FROM k.site
