-- Wordings that at least two accounts posted, without mentions, links and repeated spaces.
WITH w AS (
  SELECT list_aggregate(list_filter(string_split(lower(regexp_replace(regexp_replace(tweet_text, 'İ', 'i' || chr(775), 'g'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), ' '),
           lambda t: t <> '' AND NOT starts_with(t, '@') AND NOT starts_with(t, 'http://') AND NOT starts_with(t, 'https://')), 'string_agg', ' ') AS wording,
         username, country_name, utc_time
  FROM geoposts)
SELECT wording, count(*)::BIGINT AS n_posts, count(DISTINCT username)::BIGINT AS n_users, count(DISTINCT country_name)::BIGINT AS n_countries,
       min(utc_time) AS first_utc_time, max(utc_time) AS last_utc_time
FROM w WHERE wording <> '' GROUP BY 1 HAVING count(DISTINCT username) >= 2
