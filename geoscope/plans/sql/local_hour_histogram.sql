-- Posts per country and local hour of day.
SELECT country_name, ((((utc_time + 1000 * timezone_offset)) % 86400000 + 86400000) % 86400000) // 3600000::BIGINT AS local_hour, count(*)::BIGINT AS n_posts
FROM geoposts
GROUP BY 1, 2
