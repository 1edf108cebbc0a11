-- Occurrences of every surviving lower-cased word.
WITH t AS (
  SELECT unnest((CASE WHEN lower(regexp_replace(regexp_replace(tweet_text, 'İ', 'i' || chr(775), 'g'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')) <> '' AND rtrim(lower(regexp_replace(regexp_replace(tweet_text, 'İ', 'i' || chr(775), 'g'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(lower(regexp_replace(regexp_replace(tweet_text, 'İ', 'i' || chr(775), 'g'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), ' '), ' ') END)) AS term
  FROM geoposts),
f AS (
  SELECT * FROM t WHERE length(regexp_replace(term, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) >= 2 AND term NOT IN (SELECT term FROM stop_words WHERE term IS NOT NULL))
SELECT term, count(*)::BIGINT AS n FROM f GROUP BY term
