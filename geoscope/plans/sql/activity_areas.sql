-- Connected areas of map tiles with more than ten posts.
WITH RECURSIVE t AS (
  SELECT username, place_name, greatest(0, least(4096 - 1, floor((longitude + 180) / 360 * 4096)))::INTEGER AS tile_x,
         greatest(0, least(4096 - 1, floor(greatest(-1e9, least(1e9, (1 - asinh(tan(radians(latitude))) / pi()) / 2 * 4096)))))::INTEGER AS tile_y
  FROM geoposts WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT isnan(latitude) AND NOT isnan(longitude)),
busy AS (SELECT tile_x AS x, tile_y AS y FROM t GROUP BY 1, 2 HAVING count(*) > 10),
reach AS (
  SELECT x, y, x AS ax, y AS ay FROM busy
  UNION
  SELECT b.x, b.y, r.ax, r.ay FROM reach r JOIN busy b ON abs(b.y - r.y) <= 1 AND (b.x - r.x + 4097) % 4096 <= 2),
area AS (SELECT x, y, min((ax, ay)) AS a FROM reach GROUP BY 1, 2),
p AS (SELECT t.*, a FROM t JOIN area ON tile_x = x AND tile_y = y),
names AS (SELECT a, place_name, row_number() OVER (PARTITION BY a ORDER BY count(*) DESC, place_name) AS rank FROM p GROUP BY 1, 2)
SELECT a[1] AS area_x, a[2] AS area_y, count(DISTINCT (tile_x, tile_y))::BIGINT AS n_tiles, count(*)::BIGINT AS n_posts, count(DISTINCT username)::BIGINT AS n_users,
       any_value(names.place_name) AS place_name
FROM p JOIN (SELECT a, place_name FROM names WHERE rank = 1) names USING (a) GROUP BY a
