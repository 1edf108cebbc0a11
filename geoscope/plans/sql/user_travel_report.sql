-- Accounts posting from two or more country codes.
SELECT username,
       count(DISTINCT country_code)::BIGINT AS n_countries,
       list_sort(list_distinct(list(country_code))) AS country_codes,
       count(*)::BIGINT AS n_posts
FROM geoposts
WHERE username IS NOT NULL
GROUP BY username
HAVING count(DISTINCT country_code) >= 2
