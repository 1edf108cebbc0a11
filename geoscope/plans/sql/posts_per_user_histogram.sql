-- Accounts per number of posts made.
WITH u AS (SELECT username, count(*)::BIGINT AS posts_per_user FROM geoposts WHERE username IS NOT NULL GROUP BY username)
SELECT posts_per_user, count(*)::BIGINT AS n_users FROM u GROUP BY posts_per_user
