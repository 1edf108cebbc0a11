-- Posts, distinct users and distinct countries per language.
SELECT language, count(*)::BIGINT AS n_posts, count(DISTINCT username)::BIGINT AS n_users,
       count(DISTINCT country_name)::BIGINT AS n_countries
FROM geoposts
GROUP BY language
