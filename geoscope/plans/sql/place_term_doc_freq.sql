-- Posts of each place holding each lower-cased token.
WITH d AS (SELECT place_name, unnest(list_distinct((CASE WHEN lower(regexp_replace(regexp_replace(tweet_text, 'İ', 'i' || chr(775), 'g'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')) <> '' AND rtrim(lower(regexp_replace(regexp_replace(tweet_text, 'İ', 'i' || chr(775), 'g'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(lower(regexp_replace(regexp_replace(tweet_text, 'İ', 'i' || chr(775), 'g'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), ' '), ' ') END))) AS term FROM geoposts)
SELECT place_name, term, count(*)::BIGINT AS doc_freq FROM d GROUP BY 1, 2
