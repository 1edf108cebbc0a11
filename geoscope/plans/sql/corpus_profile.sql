-- Eleven statistics of the whole corpus.
WITH p AS (
  SELECT username, country_name, place_name, language, latitude, longitude,
         length(regexp_replace(tweet_text, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) AS n_chars,
         len((CASE WHEN tweet_text <> '' AND rtrim(tweet_text, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(tweet_text, ' '), ' ') END)) AS n_words
  FROM geoposts)
SELECT count(*)::BIGINT AS n_posts,
       count(DISTINCT username)::BIGINT AS n_users,
       count(DISTINCT country_name)::BIGINT AS n_countries,
       count(DISTINCT place_name)::BIGINT AS n_places,
       count(DISTINCT language)::BIGINT AS n_languages,
       min(latitude) AS min_lat, min(longitude) AS min_lon,
       max(latitude) AS max_lat, max(longitude) AS max_lon,
       CASE WHEN count(*) > 0 THEN (coalesce(sum(n_chars), 0) // count(*))::BIGINT END AS avg_chars,
       CASE WHEN count(*) > 0 THEN (coalesce(sum(n_words), 0) // count(*))::BIGINT END AS avg_words
FROM p
