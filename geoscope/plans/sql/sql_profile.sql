-- The first nine corpus statistics; n_posts counts non-null country names.
SELECT count(country_name)::BIGINT AS n_posts,
       count(DISTINCT username)::BIGINT AS n_users,
       count(DISTINCT country_name)::BIGINT AS n_countries,
       count(DISTINCT place_name)::BIGINT AS n_places,
       count(DISTINCT language)::BIGINT AS n_languages,
       min(latitude) AS min_lat, min(longitude) AS min_lon,
       max(latitude) AS max_lat, max(longitude) AS max_lon
FROM geoposts
