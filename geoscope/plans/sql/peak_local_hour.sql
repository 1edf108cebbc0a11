-- The busiest local hour per country, smallest hour on ties.
WITH h AS (
  SELECT country_name, ((((utc_time + 1000 * timezone_offset)) % 86400000 + 86400000) % 86400000) // 3600000::BIGINT AS local_hour, count(*)::BIGINT AS n_posts
  FROM geoposts WHERE timezone_offset IS NOT NULL GROUP BY 1, 2),
r AS (
  SELECT *, row_number() OVER (PARTITION BY country_name ORDER BY n_posts DESC, local_hour ASC) AS rn,
         (sum(n_posts) OVER (PARTITION BY country_name))::BIGINT AS n_country
  FROM h)
SELECT country_name, local_hour, n_posts, n_country FROM r WHERE rn = 1
