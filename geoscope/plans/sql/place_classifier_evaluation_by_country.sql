-- Held-out accuracy of the place classifier per true country; posts of every tenth second are held out.
WITH p AS (SELECT country_name, place_name, tweet_text, lower(regexp_replace(regexp_replace(tweet_text, 'İ', 'i' || chr(775), 'g'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')) AS lowered, floor(utc_time / 1000)::BIGINT % 10 = 0 AS held_out FROM geoposts),
h AS (SELECT row_number() OVER () AS id, * FROM p WHERE held_out),
prior AS (SELECT place_name, count(*) AS n_c FROM p WHERE NOT held_out GROUP BY 1),
q AS (SELECT id, unnest(list_distinct(CASE WHEN tweet_text <> '' AND rtrim(tweet_text, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(tweet_text, ' '), ' ') END)) AS term FROM h),
qn AS (SELECT *, count(*) OVER (PARTITION BY id) AS n_terms FROM q),
t AS (SELECT place_name, unnest(list_distinct(CASE WHEN lowered <> '' AND rtrim(lowered, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(lowered, ' '), ' ') END)) AS term FROM p WHERE NOT held_out),
d AS (SELECT place_name, term, count(*) AS df FROM t GROUP BY 1, 2),
s AS (
  SELECT id, place_name, ln(max(n_c)) + sum(ln(df / n_c)) AS score FROM qn JOIN d USING (term) JOIN prior USING (place_name)
  GROUP BY 1, 2 HAVING count(*) = max(n_terms)),
w AS (SELECT id, place_name FROM (SELECT *, max(score) OVER (PARTITION BY id) AS best FROM s) WHERE best - score <= 1e-11)
SELECT country_name, count(*)::BIGINT AS n_posts, count(*) FILTER (id IN (SELECT id FROM w))::BIGINT AS n_answered,
       count(*) FILTER ((id, place_name) IN (SELECT (id, place_name) FROM w))::BIGINT AS n_correct,
       count(*) FILTER ((id, place_name) IN (SELECT (id, place_name) FROM w)) / count(*) AS accuracy
FROM h GROUP BY 1
