-- Posts per US city and local hour.
SELECT place_name, ((((utc_time + 1000 * timezone_offset)) % 86400000 + 86400000) % 86400000) // 3600000::BIGINT AS local_hour, count(*)::BIGINT AS n_posts
FROM geoposts
WHERE country_code = 'US' AND place_type = 'city'
GROUP BY 1, 2
