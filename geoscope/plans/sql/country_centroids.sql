-- Mean position of countries with more than ten rows.
SELECT country_name, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM geoposts
GROUP BY country_name
HAVING count(*) > 10
