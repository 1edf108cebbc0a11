-- Distinct tokens of each query over all its lines.
WITH q AS (SELECT DISTINCT query_id, unnest((CASE WHEN text <> '' AND rtrim(text, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(text, ' '), ' ') END)) AS term FROM place_queries)
SELECT query_id, term, (count(*) OVER (PARTITION BY query_id))::BIGINT AS n_terms FROM q
