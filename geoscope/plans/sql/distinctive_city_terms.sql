-- Per US city, the ten words that a log-likelihood ratio finds most bound to its posts.
WITH p AS (SELECT place_name, list_distinct((CASE WHEN tweet_text <> '' AND rtrim(tweet_text, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(tweet_text, ' '), ' ') END)) AS terms FROM geoposts WHERE country_code = 'US' AND place_type = 'city'),
sizes AS (SELECT place_name, count(*) AS size FROM p GROUP BY 1),
held AS (SELECT place_name, term, count(*)::BIGINT AS n_posts FROM (SELECT place_name, unnest(terms) AS term FROM p) WHERE length(regexp_replace(term, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) >= 2 AND term NOT IN (SELECT term FROM stop_words WHERE term IS NOT NULL) GROUP BY 1, 2),
whole AS (SELECT term, sum(n_posts) AS n_all FROM held GROUP BY 1),
cells AS (
  SELECT place_name, term, n_posts, (n_all - n_posts)::BIGINT AS n_elsewhere, n_posts::DOUBLE AS a, (size - n_posts)::DOUBLE AS b,
         (n_all - n_posts)::DOUBLE AS c, ((SELECT count(*) FROM p) - size - n_all + n_posts)::DOUBLE AS d
  FROM held JOIN whole USING (term) JOIN sizes USING (place_name)),
scored AS (
  SELECT *, 2 * (a * ln(a * (a + b + c + d) / ((a + b) * (a + c)))
    + CASE WHEN b > 0 THEN b * ln(b * (a + b + c + d) / ((a + b) * (b + d))) ELSE 0 END
    + CASE WHEN c > 0 THEN c * ln(c * (a + b + c + d) / ((c + d) * (a + c))) ELSE 0 END
    + CASE WHEN d > 0 THEN d * ln(d * (a + b + c + d) / ((c + d) * (b + d))) ELSE 0 END) AS score
  FROM cells WHERE c + d > 0 AND a * (c + d) > c * (a + b)),
k AS (SELECT *, row_number() OVER (PARTITION BY place_name ORDER BY round(score, 9) DESC, term DESC) AS rank FROM scored)
SELECT place_name, rank::INTEGER AS rank, term, n_posts, n_elsewhere, score FROM k WHERE rank <= 10
