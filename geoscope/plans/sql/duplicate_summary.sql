-- Rows, distinct rows, repeats and repeated groups.
WITH g AS (SELECT utc_time, country_name, country_code, place_type, place_name, language, username, user_screen_name, timezone_offset, number_of_friends, tweet_text, latitude, longitude, count(*) AS c FROM geoposts GROUP BY ALL)
SELECT coalesce(sum(c), 0)::BIGINT AS n_rows, count(*)::BIGINT AS n_distinct,
       (coalesce(sum(c), 0) - count(*))::BIGINT AS n_repeats,
       count(*) FILTER (WHERE c > 1)::BIGINT AS n_repeated_groups
FROM g
