"""Sketch-based reports stay within their stated error bounds on the sf0.1 tables."""

from pyspark.sql import functions as F

from geoscope.plans import approx, reports, words
from geoscope.sources.tables import read_table


def test_bounds(spark, data_root):
    d = f"{data_root}/sf0.1"
    posts, stops = read_table(spark, d, "geoposts"), read_table(spark, d, "stop_words")

    exact = reports.corpus_profile(posts).first()
    est = approx.approx_corpus_profile(posts).first()
    for c in ["n_users", "n_countries", "n_places", "n_languages"]:
        assert abs(est[c] - exact[c]) <= max(1, 0.05 * exact[c])
    for c in ["n_posts", "min_lat", "min_lon", "max_lat", "max_lon", "avg_chars", "avg_words"]:
        assert est[c] == exact[c]

    users_exact = {r.country_name: r.n for r in posts.groupBy("country_name").agg(
        F.count_distinct("username").alias("n")).collect()}
    for r in approx.approx_distinct_users_by_country(posts).collect():
        assert abs(r.n_users - users_exact[r.country_name]) <= max(1, 0.05 * users_exact[r.country_name])

    counts = {r.term: r.n for r in words.term_frequencies(posts.filter("country_code = 'US'"), stops).collect()}
    total = sum(counts.values())
    tenth = sorted(counts.values(), reverse=True)[9]
    got = {r.term: r.n for r in approx.approx_top_terms(posts, stops).collect()}
    assert len(got) == 10
    for t, n in got.items():
        assert abs(n - counts[t]) <= 0.001 * total
    for t, c in counts.items():
        if c > tenth + 0.002 * total:
            assert t in got

    cities = {r.place_name: r.n_posts for r in reports.city_counts(posts).collect()}
    t_all = sum(cities.values())
    est_c = {r.place_name: r.n_posts for r in approx.approx_city_ranking(posts).collect()}
    for p, n in est_c.items():
        assert abs(n - cities[p]) <= 0.001 * t_all
    for p, c in cities.items():
        if c > 0.002 * t_all:
            assert p in est_c
