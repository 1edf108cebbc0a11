-- Each account's most frequent country and its share of the account's posts.
WITH pc AS (
  SELECT username, country_name, count(*)::BIGINT AS n FROM geoposts WHERE username IS NOT NULL GROUP BY 1, 2),
tot AS (SELECT username, sum(n)::BIGINT AS n_posts FROM pc GROUP BY username),
best AS (
  SELECT username, country_name, n,
         row_number() OVER (PARTITION BY username ORDER BY n DESC, country_name ASC) AS rn
  FROM pc WHERE country_name IS NOT NULL)
SELECT t.username, b.country_name, t.n_posts, coalesce(b.n, 0)::BIGINT AS n_home,
       coalesce(b.n, 0) / t.n_posts AS share
FROM tot t LEFT JOIN best b ON b.username = t.username AND b.rn = 1
