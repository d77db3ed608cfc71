WITH raw AS (SELECT * FROM postings_raw QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1),
x AS (SELECT site, scrape_date - CAST(CASE WHEN regexp_full_match(date_posted, '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') THEN TRY_CAST(date_posted AS TIMESTAMP) END AS DATE) AS lag FROM raw)
SELECT site, count(*) AS rows, count(*) FILTER (WHERE lag IS NULL) AS unparsed, avg(lag) AS mean_lag,
  CAST(max(lag) AS INTEGER) AS max_lag, count(*) FILTER (WHERE lag > 30) AS stale FROM x GROUP BY site
