-- Moves of accounts between US cities, and the accounts that made them.
WITH v AS (
  SELECT username, place_name AS to_place, lag(place_name) OVER (PARTITION BY username ORDER BY utc_time, place_name) AS from_place
  FROM geoposts WHERE country_code = 'US' AND place_type = 'city')
SELECT from_place, to_place, count(*)::BIGINT AS n_moves, count(DISTINCT username)::BIGINT AS n_users
FROM v WHERE from_place <> to_place GROUP BY 1, 2
