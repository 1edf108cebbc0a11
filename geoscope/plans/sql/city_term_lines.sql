-- The busiest-city word report as one tab-separated line per city.
WITH cities AS (
  SELECT place_name, count(*)::BIGINT AS n_posts FROM geoposts
  WHERE country_code = 'US' AND place_type = 'city' GROUP BY place_name
  ORDER BY n_posts DESC, place_name DESC LIMIT 5),
t AS (
  SELECT g.place_name, unnest((CASE WHEN tweet_text <> '' AND rtrim(tweet_text, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(tweet_text, ' '), ' ') END)) AS term
  FROM geoposts g SEMI JOIN cities USING (place_name)
  WHERE g.country_code = 'US' AND g.place_type = 'city'),
f AS (SELECT * FROM t WHERE length(regexp_replace(term, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) >= 2 AND term NOT IN (SELECT term FROM stop_words WHERE term IS NOT NULL)),
c AS (SELECT place_name, term, count(*)::BIGINT AS n FROM f GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY place_name ORDER BY n DESC, term DESC) AS rank FROM c),
top AS (
  SELECT cities.place_name, cities.n_posts, k.rank::INTEGER AS rank, k.term, k.n
  FROM cities LEFT JOIN k ON k.place_name = cities.place_name AND k.rank <= 10),
lines AS (
  SELECT place_name, n_posts,
         place_name || chr(9) || n_posts::VARCHAR ||
         coalesce(string_agg(chr(9) || term || chr(9) || n::VARCHAR, '' ORDER BY rank), '') AS line
  FROM top GROUP BY place_name, n_posts)
SELECT row_number() OVER (ORDER BY n_posts DESC, place_name DESC)::INTEGER AS position, place_name, line FROM lines
