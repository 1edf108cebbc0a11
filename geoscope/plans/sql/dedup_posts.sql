-- Distinct posts with their number of copies.
SELECT utc_time, country_name, country_code, place_type, place_name, language, username, user_screen_name, timezone_offset, number_of_friends, tweet_text, latitude, longitude, count(*)::BIGINT AS n_copies
FROM geoposts
GROUP BY ALL
