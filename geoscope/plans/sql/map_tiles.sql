-- Posts and distinct accounts of every web map tile at the zoom levels 0 to 12.
WITH t AS (
  SELECT zoom, username, greatest(0, least(2 ** zoom - 1, floor((longitude + 180) / 360 * 2 ** zoom)))::INTEGER AS tile_x,
         greatest(0, least(2 ** zoom - 1, floor(greatest(-1e9, least(1e9, (1 - asinh(tan(radians(latitude))) / pi()) / 2 * 2 ** zoom)))))::INTEGER AS tile_y
  FROM geoposts CROSS JOIN (SELECT unnest(range(13))::INTEGER AS zoom)
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT isnan(latitude) AND NOT isnan(longitude))
SELECT zoom, tile_x, tile_y, count(*)::BIGINT AS n_posts, count(DISTINCT username)::BIGINT AS n_users FROM t GROUP BY 1, 2, 3
