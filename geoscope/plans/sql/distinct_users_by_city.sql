-- Posts and distinct accounts per US city.
SELECT place_name, count(*)::BIGINT AS n_posts, count(DISTINCT username)::BIGINT AS n_users
FROM geoposts
WHERE country_code = 'US' AND place_type = 'city'
GROUP BY place_name
