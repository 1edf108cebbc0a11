-- Neighbouring posts of an account more than 100 km apart and farther than 1000 km/h covers.
WITH p AS (
  SELECT DISTINCT username, utc_time, latitude, longitude FROM geoposts
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT isnan(latitude) AND NOT isnan(longitude)),
n AS (
  SELECT username, lag(utc_time) OVER w AS from_utc_time, lag(latitude) OVER w AS from_latitude, lag(longitude) OVER w AS from_longitude,
         utc_time AS to_utc_time, latitude AS to_latitude, longitude AS to_longitude
  FROM p WINDOW w AS (PARTITION BY username ORDER BY utc_time, latitude, longitude)),
d AS (
  SELECT *, 2 * 6371 * asin(sqrt(least(1, sin(radians(to_latitude - from_latitude) / 2) ** 2
         + cos(radians(from_latitude)) * cos(radians(to_latitude)) * sin(radians(to_longitude - from_longitude) / 2) ** 2))) AS distance_km
  FROM n WHERE from_utc_time IS NOT NULL)
SELECT * FROM d WHERE distance_km > 100 AND distance_km > (to_utc_time - from_utc_time) / 3600000 * 1000
