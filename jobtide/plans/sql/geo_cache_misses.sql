WITH misses AS (SELECT DISTINCT location FROM master_postings m WHERE location IS NOT NULL
           AND NOT EXISTS (SELECT 1 FROM geo_cache g WHERE g.location = m.location)),
resolved AS (SELECT mi.location,
    CASE WHEN coalesce(g.failed, false) THEN 'Error' WHEN g.address IS NOT NULL THEN coalesce(nullif(CASE WHEN attributes IS NOT NULL THEN CASE WHEN map_contains(attributes, 'Country') THEN attributes['Country'] ELSE CASE WHEN map_contains(attributes, 'CntryName') THEN attributes['CntryName'] ELSE NULL END END END, ''), regexp_replace(string_split(address, ',')[-1], '^\s+|\s+$', '', 'g')) ELSE 'Desconocido' END AS country,
    CASE WHEN coalesce(g.failed, false) THEN 'Error' WHEN g.address IS NOT NULL THEN coalesce(nullif(CASE WHEN attributes IS NOT NULL THEN CASE WHEN map_contains(attributes, 'City') THEN attributes['City'] ELSE CASE WHEN map_contains(attributes, 'Region') THEN attributes['Region'] ELSE CASE WHEN map_contains(attributes, 'District') THEN attributes['District'] ELSE NULL END END END END, ''), regexp_replace(string_split(address, ',')[1], '^\s+|\s+$', '', 'g')) ELSE 'Desconocido' END AS city,
    CASE WHEN coalesce(g.failed, false) THEN 'error' WHEN g.address IS NOT NULL THEN 'ok' ELSE 'unknown' END AS status
  FROM misses mi LEFT JOIN gazetteer g ON g.location = mi.location),
cache AS (SELECT location, country, city, status FROM geo_cache UNION ALL SELECT * FROM resolved)
SELECT location FROM misses
