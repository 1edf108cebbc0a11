-- Posts of each US city, and the other located posts for which it is the nearest city within 50 km.
WITH p AS (SELECT row_number() OVER () AS id, *, coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT isnan(latitude) AND NOT isnan(longitude), false) AS usable FROM geoposts WHERE country_code = 'US'),
c AS (
  SELECT place_name, count(*)::BIGINT AS n_city_posts, avg(latitude) FILTER (usable) AS lat, avg(longitude) FILTER (usable) AS lon
  FROM p WHERE place_type = 'city' GROUP BY 1 HAVING count(*) FILTER (usable) > 10),
d AS (
  SELECT id, c.place_name,
         2 * 6371 * asin(sqrt(least(1, sin(radians(lat - latitude) / 2) ** 2 + cos(radians(latitude)) * cos(radians(lat)) * sin(radians(lon - longitude) / 2) ** 2))) AS km
  FROM p, c WHERE place_type <> 'city' AND usable),
n AS (SELECT place_name FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY km, place_name) AS rank FROM d WHERE km <= 50) WHERE rank = 1)
SELECT c.place_name, n_city_posts, count(n.place_name)::BIGINT AS n_nearby_posts FROM c LEFT JOIN n USING (place_name) GROUP BY 1, 2
