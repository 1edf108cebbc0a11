-- Rows per place, the table's rows and the prior.
SELECT place_name, count(*)::BIGINT AS n_posts, (SELECT count(*) FROM geoposts)::BIGINT AS n_total,
       count(*) / (SELECT count(*) FROM geoposts) AS prior
FROM geoposts GROUP BY place_name
