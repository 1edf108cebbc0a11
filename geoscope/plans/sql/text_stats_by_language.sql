-- Text length statistics per language.
WITH p AS (
  SELECT language, length(regexp_replace(tweet_text, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) AS n_chars, len((CASE WHEN tweet_text <> '' AND rtrim(tweet_text, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(tweet_text, ' '), ' ') END)) AS n_words FROM geoposts)
SELECT language, count(*)::BIGINT AS n_posts,
       coalesce(sum(n_chars), 0)::BIGINT AS total_chars,
       coalesce(sum(n_words), 0)::BIGINT AS total_tokens,
       (coalesce(sum(n_chars), 0) // count(*))::BIGINT AS avg_chars,
       (coalesce(sum(n_words), 0) // count(*))::BIGINT AS avg_words,
       max(n_chars)::BIGINT AS max_chars
FROM p
GROUP BY language
