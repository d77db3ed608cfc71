SELECT title, company, location, min(scrape_date) AS first_seen, max(scrape_date) AS last_seen,
  count(DISTINCT scrape_date) AS days_seen, count(DISTINCT job_url) AS urls,
  list_sort(list(DISTINCT site) FILTER (WHERE site IS NOT NULL)) AS sites
FROM postings_raw GROUP BY title, company, location HAVING count(DISTINCT scrape_date) >= 2
