-- The corpus profile as eleven (position, metric, value) rows.
WITH p AS (
  SELECT username, country_name, place_name, language, latitude, longitude,
         length(regexp_replace(tweet_text, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) AS n_chars,
         len((CASE WHEN tweet_text <> '' AND rtrim(tweet_text, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(tweet_text, ' '), ' ') END)) AS n_words
  FROM geoposts),
s AS (
  SELECT count(*)::BIGINT AS n_posts,
         count(DISTINCT username)::BIGINT AS n_users,
         count(DISTINCT country_name)::BIGINT AS n_countries,
         count(DISTINCT place_name)::BIGINT AS n_places,
         count(DISTINCT language)::BIGINT AS n_languages,
         min(latitude) AS min_lat, min(longitude) AS min_lon,
         max(latitude) AS max_lat, max(longitude) AS max_lon,
         CASE WHEN count(*) > 0 THEN (coalesce(sum(n_chars), 0) // count(*))::BIGINT END AS avg_chars,
         CASE WHEN count(*) > 0 THEN (coalesce(sum(n_words), 0) // count(*))::BIGINT END AS avg_words
  FROM p)
SELECT 1::INTEGER AS position, 'n_posts' AS metric, n_posts::DOUBLE AS value FROM s
UNION ALL SELECT 2, 'n_users', n_users::DOUBLE FROM s
UNION ALL SELECT 3, 'n_countries', n_countries::DOUBLE FROM s
UNION ALL SELECT 4, 'n_places', n_places::DOUBLE FROM s
UNION ALL SELECT 5, 'n_languages', n_languages::DOUBLE FROM s
UNION ALL SELECT 6, 'min_lat', min_lat FROM s
UNION ALL SELECT 7, 'min_lon', min_lon FROM s
UNION ALL SELECT 8, 'max_lat', max_lat FROM s
UNION ALL SELECT 9, 'max_lon', max_lon FROM s
UNION ALL SELECT 10, 'avg_chars', avg_chars::DOUBLE FROM s
UNION ALL SELECT 11, 'avg_words', avg_words::DOUBLE FROM s
