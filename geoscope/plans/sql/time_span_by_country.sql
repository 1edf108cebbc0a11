-- First and last stored time per country and rows before 2000.
SELECT country_name, count(*)::BIGINT AS n_posts, min(utc_time) AS first_utc_time, max(utc_time) AS last_utc_time,
       count(*) FILTER (WHERE utc_time < 946684800000)::BIGINT AS n_before_2000
FROM geoposts
GROUP BY country_name
