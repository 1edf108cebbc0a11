-- Case-kept word counts per US city.
WITH t AS (
  SELECT place_name, unnest((CASE WHEN tweet_text <> '' AND rtrim(tweet_text, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(tweet_text, ' '), ' ') END)) AS term
  FROM geoposts WHERE country_code = 'US' AND place_type = 'city'),
f AS (
  SELECT * FROM t WHERE length(regexp_replace(term, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) >= 2 AND term NOT IN (SELECT term FROM stop_words WHERE term IS NOT NULL))
SELECT place_name, term, count(*)::BIGINT AS n FROM f GROUP BY 1, 2
