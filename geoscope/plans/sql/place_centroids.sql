-- Mean position of (country, place) groups with more than ten rows.
SELECT country_name, place_name, count(*)::BIGINT AS n_posts, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM geoposts
GROUP BY country_name, place_name
HAVING count(*) > 10
