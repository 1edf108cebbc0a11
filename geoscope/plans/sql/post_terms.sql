-- One row per token occurrence, with its 0-based index.
WITH p AS (SELECT utc_time, username, country_code, place_name, (CASE WHEN tweet_text <> '' AND rtrim(tweet_text, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(tweet_text, ' '), ' ') END) AS toks FROM geoposts)
SELECT utc_time, username, country_code, place_name,
       unnest(generate_series(0, len(toks) - 1))::INTEGER AS token_index, unnest(toks) AS term
FROM p
