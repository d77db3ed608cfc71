WITH found AS (SELECT scrape_date AS day, site, count(DISTINCT seq) AS n FROM postings_raw GROUP BY ALL),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM found),
grid AS (
  SELECT day, site, coalesce(n, 0) AS postings, day IN (SELECT day FROM found) AS run
  FROM days CROSS JOIN (SELECT DISTINCT site FROM found) LEFT JOIN found USING (day, site)),
earlier AS (
  SELECT g.day, g.site, g.postings, g.run, list(e.postings ORDER BY e.day DESC)[1:7] AS seven, count(e.day) AS n
  FROM grid g LEFT JOIN grid e ON e.site = g.site AND e.day < g.day AND e.run GROUP BY ALL),
judged AS (SELECT *, CASE WHEN n >= 7 THEN CAST(list_aggregate(seven, 'median') AS BIGINT) END AS usual FROM earlier)
SELECT day, site, postings, usual,
  CASE WHEN NOT run THEN 'no run' WHEN postings = 0 THEN 'silent' WHEN postings * 2 < usual THEN 'low' ELSE 'ok' END AS status
FROM judged
