WITH terms AS (SELECT UNNEST(['Data Engineer', 'Data Analyst', 'Python Developer', 'Backend Engineer', 'Software Developer', 'IA Engineer']) AS search_query, UNNEST(range(1, 7)) AS t),
places AS (SELECT UNNEST(['Málaga', 'Granada', 'Sevilla', 'Madrid', 'Barcelona', 'Spain']) AS location, UNNEST(range(0, 6)) AS p),
grid AS (SELECT CAST(6 * p + t AS INTEGER) AS search_no, search_query, location, p = 5 AS is_remote,
           CASE WHEN p = 5 THEN 'Remote (Spain)' ELSE location END AS search_location FROM places, terms)
SELECT search_no, grid.search_query, grid.location, grid.is_remote, grid.search_location,
  ['linkedin', 'indeed', 'glassdoor'] AS sites, count(DISTINCT seq) AS collected
FROM grid LEFT JOIN postings_raw r ON r.search_query = grid.search_query AND r.search_location = grid.search_location
GROUP BY ALL
