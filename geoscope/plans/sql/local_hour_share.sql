-- Posts per country and local hour as a share of the country's posts.
WITH h AS (
  SELECT country_name, ((((utc_time + 1000 * timezone_offset)) % 86400000 + 86400000) % 86400000) // 3600000::BIGINT AS local_hour, count(*)::BIGINT AS n_posts
  FROM geoposts GROUP BY 1, 2)
SELECT country_name, local_hour, n_posts,
       (sum(n_posts) OVER (PARTITION BY country_name))::BIGINT AS n_country,
       n_posts / sum(n_posts) OVER (PARTITION BY country_name) AS share
FROM h
