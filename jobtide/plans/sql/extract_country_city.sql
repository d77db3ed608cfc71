SELECT location, coalesce(nullif(CASE WHEN attributes IS NOT NULL THEN CASE WHEN map_contains(attributes, 'Country') THEN attributes['Country'] ELSE CASE WHEN map_contains(attributes, 'CntryName') THEN attributes['CntryName'] ELSE NULL END END END, ''), regexp_replace(string_split(address, ',')[-1], '^\s+|\s+$', '', 'g')) AS country, coalesce(nullif(CASE WHEN attributes IS NOT NULL THEN CASE WHEN map_contains(attributes, 'City') THEN attributes['City'] ELSE CASE WHEN map_contains(attributes, 'Region') THEN attributes['Region'] ELSE CASE WHEN map_contains(attributes, 'District') THEN attributes['District'] ELSE NULL END END END END, ''), regexp_replace(string_split(address, ',')[1], '^\s+|\s+$', '', 'g')) AS city FROM gazetteer WHERE NOT failed AND address IS NOT NULL
