-- Posts per country, local weekday (1 = Monday) and local hour.
SELECT country_name,
       ((((((((utc_time + 1000 * timezone_offset)) - ((((utc_time + 1000 * timezone_offset)) % 86400000 + 86400000) % 86400000)) // 86400000) + 3) % 7) + 7) % 7 + 1)::INTEGER AS local_weekday,
       ((((utc_time + 1000 * timezone_offset)) % 86400000 + 86400000) % 86400000) // 3600000::BIGINT AS local_hour,
       count(*)::BIGINT AS n_posts
FROM geoposts
GROUP BY 1, 2, 3
