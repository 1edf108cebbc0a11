-- Known and unknown tokens of every query.
WITH q AS (SELECT DISTINCT query_id, unnest((CASE WHEN text <> '' AND rtrim(text, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(text, ' '), ' ') END)) AS term FROM place_queries),
known AS (
  SELECT DISTINCT term FROM (SELECT unnest((CASE WHEN lower(regexp_replace(regexp_replace(tweet_text, 'İ', 'i' || chr(775), 'g'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')) <> '' AND rtrim(lower(regexp_replace(regexp_replace(tweet_text, 'İ', 'i' || chr(775), 'g'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(lower(regexp_replace(regexp_replace(tweet_text, 'İ', 'i' || chr(775), 'g'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), ' '), ' ') END)) AS term FROM geoposts)
  WHERE term IN (SELECT term FROM q)),
per AS (
  SELECT q.query_id, count(*) AS n_terms, count(k.term) AS n_known,
         list_sort(list(q.term) FILTER (WHERE k.term IS NULL)) AS unknown_terms
  FROM q LEFT JOIN known k ON k.term = q.term GROUP BY q.query_id),
ids AS (SELECT DISTINCT query_id FROM place_queries)
SELECT ids.query_id, coalesce(per.n_terms, 0)::BIGINT AS n_terms, coalesce(per.n_known, 0)::BIGINT AS n_known,
       coalesce(per.unknown_terms, []::VARCHAR[]) AS unknown_terms
FROM ids LEFT JOIN per USING (query_id)
