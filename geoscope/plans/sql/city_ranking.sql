-- Posts per US city, ranked.
SELECT place_name, count(*)::BIGINT AS n_posts,
       row_number() OVER (ORDER BY count(*) DESC, place_name ASC NULLS FIRST)::BIGINT AS position
FROM geoposts
WHERE country_code = 'US' AND place_type = 'city'
GROUP BY place_name
