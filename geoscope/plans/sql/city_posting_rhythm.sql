-- Posts per US city, local weekday (1 = Monday) and local hour.
WITH p AS (SELECT place_name, utc_time + 1000 * timezone_offset AS ms FROM geoposts WHERE country_code = 'US' AND place_type = 'city')
SELECT place_name, isodow(DATE '1970-01-01' + floor(ms / 86400000)::INTEGER)::INTEGER AS local_weekday,
       floor((ms - 86400000 * floor(ms / 86400000)) / 3600000)::BIGINT AS local_hour, count(*)::BIGINT AS n_posts
FROM p GROUP BY 1, 2, 3
