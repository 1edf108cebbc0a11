-- Repaired posts without repeats, and the rows behind each.
WITH r AS (
  SELECT CASE WHEN utc_time BETWEEN 100000000 AND 99999999999 THEN utc_time * 1000 ELSE utc_time END AS utc_time,
         trim(country_name, ' ') AS country_name, upper(trim(country_code, ' ')) AS country_code, lower(trim(place_type, ' ')) AS place_type,
         trim(place_name, ' ') AS place_name, trim(language, ' ') AS language, trim(username, ' ') AS username, trim(user_screen_name, ' ') AS user_screen_name,
         timezone_offset, number_of_friends, tweet_text, latitude, longitude,
         coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT isnan(latitude) AND NOT isnan(longitude)
                  AND NOT (latitude = 0 AND longitude = 0), false) AS located
  FROM geoposts),
c AS (
  SELECT place_name, min(country_name) AS name, min(country_code) AS code FROM r WHERE country_name <> '' AND country_code <> '' AND place_name <> ''
  GROUP BY 1 HAVING count(DISTINCT (country_name, country_code)) = 1)
SELECT utc_time, CASE WHEN country_name = '' OR country_code = '' THEN coalesce(name, country_name) ELSE country_name END AS country_name,
       CASE WHEN country_name = '' OR country_code = '' THEN coalesce(code, country_code) ELSE country_code END AS country_code,
       place_type, place_name, language, username, user_screen_name, timezone_offset, number_of_friends, tweet_text,
       CASE WHEN located THEN latitude END AS latitude, CASE WHEN located THEN longitude END AS longitude, count(*)::BIGINT AS n_rows
FROM r LEFT JOIN c USING (place_name) GROUP BY ALL
