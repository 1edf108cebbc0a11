-- Cities ranked by posts within every country code.
SELECT country_code, place_name, count(*)::BIGINT AS n_posts,
       row_number() OVER (PARTITION BY country_code ORDER BY count(*) DESC, place_name ASC NULLS FIRST)::BIGINT AS position
FROM geoposts
WHERE place_type = 'city'
GROUP BY country_code, place_name
