-- Per language, the hundred word pairs that stand together far more often than chance; an account counts once a phrase.
WITH w AS (
  SELECT language, username, list_filter(string_split(lower(regexp_replace(regexp_replace(tweet_text, 'İ', 'i' || chr(775), 'g'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), ' '), lambda t: t <> '') AS words
  FROM geoposts),
i AS (SELECT *, unnest(range(1, len(words))) AS i FROM w),
u AS (SELECT DISTINCT language, username, words[i] AS first, words[i + 1] AS second FROM i),
n AS (SELECT language, first, second, count(*)::BIGINT AS a FROM u GROUP BY 1, 2, 3),
m AS (
  SELECT *, sum(a) OVER (PARTITION BY language, first)::DOUBLE AS f, sum(a) OVER (PARTITION BY language, second)::DOUBLE AS s, sum(a) OVER (PARTITION BY language)::DOUBLE AS t FROM n),
c AS (
  SELECT language, first, second, a AS n_users, 2 * (a * ln(a / (f * s / t))
    + CASE WHEN f > a THEN (f - a) * ln((f - a) / (f * (t - s) / t)) ELSE 0 END
    + CASE WHEN s > a THEN (s - a) * ln((s - a) / ((t - f) * s / t)) ELSE 0 END
    + CASE WHEN t - f - s + a > 0 THEN (t - f - s + a) * ln((t - f - s + a) / ((t - f) * (t - s) / t)) ELSE 0 END) AS score
  FROM m WHERE a >= 2 AND a > f * s / t)
SELECT *, row_number() OVER (PARTITION BY language ORDER BY round(score, 6) DESC, first, second) AS position FROM c QUALIFY position <= 100
