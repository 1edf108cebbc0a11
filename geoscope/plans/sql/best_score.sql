-- Best log score per query and the number of tied places.
WITH train AS (SELECT place_name AS cls, tweet_text FROM geoposts),
n_all AS (SELECT count(*) AS n FROM train),
prior AS (SELECT cls, count(*) AS n_c FROM train GROUP BY cls),
q AS (SELECT DISTINCT query_id, unnest((CASE WHEN text <> '' AND rtrim(text, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(text, ' '), ' ') END)) AS term FROM place_queries),
qn AS (SELECT query_id, term, count(*) OVER (PARTITION BY query_id) AS n_terms FROM q),
d AS (
  SELECT cls, term, count(*) AS df FROM (
    SELECT cls, unnest(list_distinct((CASE WHEN lower(regexp_replace(regexp_replace(tweet_text, 'İ', 'i' || chr(775), 'g'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')) <> '' AND rtrim(lower(regexp_replace(regexp_replace(tweet_text, 'İ', 'i' || chr(775), 'g'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(lower(regexp_replace(regexp_replace(tweet_text, 'İ', 'i' || chr(775), 'g'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), ' '), ' ') END))) AS term FROM train)
  WHERE term IN (SELECT term FROM q) GROUP BY 1, 2),
m AS (
  SELECT qn.query_id, d.cls, count(*) AS n_matched, max(qn.n_terms) AS n_terms,
         sum(ln(d.df / p.n_c)) AS ll, max(p.n_c) AS n_c
  FROM qn JOIN d ON d.term = qn.term JOIN prior p ON p.cls = d.cls
  GROUP BY 1, 2),
s AS (
  SELECT query_id, cls, ln(n_c / (SELECT n FROM n_all)) + ll AS log_score
  FROM m WHERE n_matched = n_terms),
w AS (
  SELECT *, max(log_score) OVER (PARTITION BY query_id) AS best FROM s)
SELECT query_id, max(log_score) AS best_log_score, count(*)::BIGINT AS n_winners FROM w WHERE best - log_score <= 1e-12 * greatest(1, abs(best)) GROUP BY query_id
