-- The ten commonest lower-cased hashtags per country code.
WITH t AS (
  SELECT country_code, unnest((CASE WHEN lower(regexp_replace(regexp_replace(tweet_text, 'İ', 'i' || chr(775), 'g'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')) <> '' AND rtrim(lower(regexp_replace(regexp_replace(tweet_text, 'İ', 'i' || chr(775), 'g'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(lower(regexp_replace(regexp_replace(tweet_text, 'İ', 'i' || chr(775), 'g'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), ' '), ' ') END)) AS term
  FROM geoposts),
f AS (
  SELECT * FROM t
  WHERE length(regexp_replace(term, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) >= 2 AND starts_with(term, '#')),
c AS (SELECT country_code, term, count(*)::BIGINT AS n FROM f GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY n DESC, term DESC) AS r FROM c)
SELECT country_code, term AS hashtag, n,
       row_number() OVER (PARTITION BY country_code ORDER BY n DESC, term ASC)::BIGINT AS position
FROM k WHERE r <= 10
