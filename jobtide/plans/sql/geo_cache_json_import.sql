SELECT location, country, city FROM geo_cache
