-- Per post: UTF-16 length, code points and tokens of its text.
SELECT utc_time, username, place_name, tweet_text,
       length(regexp_replace(tweet_text, '[\x{10000}-\x{10FFFF}]', 'xx', 'g'))::BIGINT AS n_chars,
       length(tweet_text)::BIGINT AS n_code_points,
       len((CASE WHEN tweet_text <> '' AND rtrim(tweet_text, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(tweet_text, ' '), ' ') END))::BIGINT AS n_tokens
FROM geoposts
