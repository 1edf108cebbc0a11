-- Posts per country, ranked by count desc, then name.
SELECT country_name, count(*)::BIGINT AS n_posts,
       row_number() OVER (ORDER BY count(*) DESC, country_name ASC NULLS FIRST)::BIGINT AS position
FROM geoposts
GROUP BY country_name
