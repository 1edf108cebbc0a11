-- Posts per country and UTC calendar date.
SELECT country_name, (DATE '1970-01-01' + (((utc_time) - (((utc_time) % 86400000 + 86400000) % 86400000)) // 86400000)::INTEGER) AS utc_date, count(*)::BIGINT AS n_posts
FROM geoposts
GROUP BY 1, 2
