-- Per country and UTC date, the ten words whose number of users rose most above the seven dates before.
WITH t AS (
  SELECT country_code, ((utc_time - ((utc_time % 86400000 + 86400000) % 86400000)) // 86400000)::INTEGER AS day, username, unnest((CASE WHEN lower(regexp_replace(regexp_replace(tweet_text, 'İ', 'i' || chr(775), 'g'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')) <> '' AND rtrim(lower(regexp_replace(regexp_replace(tweet_text, 'İ', 'i' || chr(775), 'g'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(lower(regexp_replace(regexp_replace(tweet_text, 'İ', 'i' || chr(775), 'g'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), ' '), ' ') END)) AS term
  FROM geoposts),
u AS (SELECT country_code, day, term, count(DISTINCT username)::BIGINT AS n_users FROM t WHERE length(regexp_replace(term, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) >= 2 AND term NOT IN (SELECT term FROM stop_words WHERE term IS NOT NULL) GROUP BY 1, 2, 3),
s AS (
  SELECT u.country_code, u.day, u.term, u.n_users, coalesce(sum(b.n_users), 0) / 7.0::DOUBLE AS usual
  FROM u LEFT JOIN u b ON b.country_code = u.country_code AND b.term = u.term AND b.day BETWEEN u.day - 7 AND u.day - 1
  GROUP BY 1, 2, 3, 4),
r AS (SELECT *, (n_users - usual) / sqrt(usual + 1) AS score FROM s),
k AS (SELECT *, row_number() OVER (PARTITION BY country_code, day ORDER BY round(score, 9) DESC, term DESC) AS position FROM r)
SELECT country_code, DATE '1970-01-01' + day AS utc_date, term, n_users, usual, score, position FROM k WHERE position <= 10
