-- The corpus profile per country.
WITH p AS (
  SELECT country_name, username, place_name, language, latitude, longitude,
         length(regexp_replace(tweet_text, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) AS n_chars,
         len((CASE WHEN tweet_text <> '' AND rtrim(tweet_text, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(tweet_text, ' '), ' ') END)) AS n_words
  FROM geoposts)
SELECT country_name,
       count(*)::BIGINT AS n_posts,
       count(DISTINCT username)::BIGINT AS n_users,
       count(DISTINCT place_name)::BIGINT AS n_places,
       count(DISTINCT language)::BIGINT AS n_languages,
       min(latitude) AS min_lat, min(longitude) AS min_lon,
       max(latitude) AS max_lat, max(longitude) AS max_lon,
       (coalesce(sum(n_chars), 0) // count(*))::BIGINT AS avg_chars,
       (coalesce(sum(n_words), 0) // count(*))::BIGINT AS avg_words
FROM p
GROUP BY country_name
