-- Posts per country and place type.
SELECT country_name, place_type, count(*)::BIGINT AS n_posts
FROM geoposts
GROUP BY country_name, place_type
