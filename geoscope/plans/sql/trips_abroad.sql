-- Trips of accounts from their home country to each other country, with visitors and mean days.
WITH p AS (SELECT username, country_name, utc_time FROM geoposts WHERE trim(country_name, ' ') <> '' AND utc_time >= 946684800000),
h AS (
  SELECT username, country_name AS home_country FROM (SELECT username, country_name, count(*) AS n FROM p GROUP BY 1, 2)
  QUALIFY row_number() OVER (PARTITION BY username ORDER BY n DESC, country_name) = 1),
r AS (
  SELECT *, row_number() OVER (PARTITION BY username ORDER BY utc_time, country_name)
          - row_number() OVER (PARTITION BY username, country_name ORDER BY utc_time) AS run FROM (SELECT DISTINCT * FROM p)),
t AS (SELECT username, country_name, run, max(utc_time) // 86400000 - min(utc_time) // 86400000 + 1 AS days FROM r GROUP BY 1, 2, 3)
SELECT home_country, country_name AS visited_country, count(*)::BIGINT AS n_trips, count(DISTINCT username)::BIGINT AS n_visitors, avg(days) AS mean_days
FROM t JOIN h USING (username) WHERE country_name <> home_country GROUP BY 1, 2
