-- The hundred most active accounts.
WITH u AS (
  SELECT username, count(*)::BIGINT AS n_posts, count(DISTINCT place_name)::BIGINT AS n_places,
         count(DISTINCT country_name)::BIGINT AS n_countries
  FROM geoposts GROUP BY username),
k AS (SELECT * FROM u ORDER BY n_posts DESC, username DESC NULLS LAST LIMIT 100)
SELECT username, n_posts, n_places, n_countries,
       row_number() OVER (ORDER BY n_posts DESC, username DESC NULLS LAST)::BIGINT AS position
FROM k
