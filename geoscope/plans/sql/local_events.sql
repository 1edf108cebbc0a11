-- Places and local dates with far more people than on the same weekday in the four weeks before and after, with the leading word.
WITH p AS (
  SELECT country_name, place_name, floor((utc_time + 1000 * timezone_offset) / 86400000)::INTEGER AS day, username,
         lower(regexp_replace(regexp_replace(tweet_text, 'İ', 'i' || chr(775), 'g'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')) AS text
  FROM geoposts WHERE timezone_offset IS NOT NULL),
c AS (SELECT country_name, place_name, day, count(DISTINCT username)::BIGINT AS n_users FROM p GROUP BY 1, 2, 3),
d AS (SELECT DISTINCT day AS other FROM c),
u AS (
  SELECT c.country_name, c.place_name, c.day, c.n_users, sum(coalesce(o.n_users, 0)) / count(*)::DOUBLE AS usual
  FROM c JOIN d ON other - c.day IN (-28, -21, -14, -7, 7, 14, 21, 28)
  LEFT JOIN c o ON o.country_name = c.country_name AND o.place_name = c.place_name AND o.day = other
  GROUP BY 1, 2, 3, 4 HAVING count(*) >= 4),
e AS (SELECT *, (n_users - usual) / sqrt(usual + 1) AS score FROM u WHERE (n_users - usual) / sqrt(usual + 1) > 3),
t AS (SELECT DISTINCT country_name, place_name, day, username, unnest(string_split(text, ' ')) AS term FROM p SEMI JOIN e USING (country_name, place_name, day)),
n AS (
  SELECT country_name, place_name, day, term, count(*) AS n FROM t
  WHERE length(regexp_replace(term, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) >= 2 AND term NOT IN (SELECT term FROM stop_words WHERE term IS NOT NULL) GROUP BY 1, 2, 3, 4),
b AS (SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY country_name, place_name, day ORDER BY n DESC, term) = 1)
SELECT country_name, place_name, DATE '1970-01-01' + day AS local_date, n_users, usual, score, term FROM e LEFT JOIN b USING (country_name, place_name, day)
