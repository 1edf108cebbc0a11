-- The stop list as a set of exact entries.
SELECT DISTINCT term FROM stop_words WHERE term IS NOT NULL
