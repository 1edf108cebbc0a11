-- Place names used with two or more country codes.
SELECT place_name,
       count(DISTINCT country_code)::BIGINT AS n_countries,
       list_sort(list_distinct(list(country_code))) AS country_codes,
       count(*)::BIGINT AS n_posts
FROM geoposts
GROUP BY place_name
HAVING count(DISTINCT country_code) >= 2
