"""Relations between queries that must hold on real tables."""

import pytest
from pyspark.sql import functions as F

from geoscope import jobs


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def _rows(df, *cols):
    return sorted((tuple(r) for r in (df.select(*cols) if cols else df).collect()), key=repr)


def test_counts_add_up(spark, sf):
    n = jobs._posts(spark, sf).count()
    by_country = jobs.posts_by_country(spark, sf)
    assert by_country.agg(F.sum("n_posts")).first()[0] == n
    assert sorted(r.position for r in by_country.collect()) == list(range(1, by_country.count() + 1))
    per_country = {r.country_name: r.n_posts for r in by_country.collect()}
    hours = jobs.local_hour_histogram(spark, sf).groupBy("country_name").agg(F.sum("n_posts").alias("n"))
    assert {r.country_name: r.n for r in hours.collect()} == per_country
    types = jobs.posts_by_country_place_type(spark, sf).groupBy("country_name").agg(F.sum("n_posts").alias("n"))
    assert {r.country_name: r.n for r in types.collect()} == per_country
    assert jobs.dedup_posts(spark, sf).agg(F.sum("n_copies")).first()[0] == n
    weekly = (jobs.weekday_hour_histogram(spark, sf).groupBy("country_name", "local_hour")
              .agg(F.sum("n_posts").alias("n_posts")))
    assert _rows(weekly) == _rows(jobs.local_hour_histogram(spark, sf))
    shares = jobs.local_hour_share(spark, sf).groupBy("country_name").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in shares)


def test_city_reports_agree(spark, sf):
    ranking = jobs.city_ranking(spark, sf)
    us = jobs.city_ranking_by_country(spark, sf).filter("country_code = 'US'").drop("country_code")
    assert _rows(us) == _rows(ranking)
    per_city = {r.place_name: r.n_posts for r in ranking.collect()}
    hours = jobs.city_local_hour_histogram(spark, sf).groupBy("place_name").agg(F.sum("n_posts").alias("n"))
    assert {r.place_name: r.n for r in hours.collect()} == per_city
    users = {r.place_name: r.n_posts for r in jobs.distinct_users_by_city(spark, sf).collect()}
    assert users == per_city


def test_word_reports_agree(spark, sf):
    top = jobs.top_terms(spark, sf)
    by_country = jobs.top_terms_by_country(spark, sf).filter("country_code = 'US'").drop("country_code")
    assert _rows(by_country, "term", "n", "position") == _rows(top, "term", "n", "position")
    city = jobs.top_city_terms(spark, sf).filter("rank IS NOT NULL")
    per_city = jobs.top_terms_per_city(spark, sf).join(city.select("place_name").distinct(), "place_name")
    assert _rows(per_city, "place_name", "rank", "term", "n") == _rows(city, "place_name", "rank", "term", "n")
    doc = jobs.place_term_doc_freq(spark, sf).groupBy("term").agg(F.sum("doc_freq").alias("n_posts"))
    assert _rows(doc) == _rows(jobs.term_document_frequency(spark, sf))


def test_classifier_reports_agree(spark, sf):
    scores = jobs.place_scores(spark, sf)
    winners = jobs.classify_place(spark, sf)
    best = scores.groupBy("query_id").agg(F.max("log_score").alias("best"))
    at_best = (scores.join(best, "query_id")
               .filter(F.col("best") - F.col("log_score") <= 1e-12 * F.greatest(F.lit(1.0), F.abs("best"))))
    assert _rows(at_best, "query_id", "place_name") == _rows(winners, "query_id", "place_name")
    full = jobs.matched_query_terms(spark, sf).filter("n_matched = n_terms")
    assert _rows(full, "query_id", "place_name") == _rows(scores, "query_id", "place_name")
    counts = {r.query_id: r.n_winners for r in jobs.best_score(spark, sf).collect()}
    assert counts == {r.query_id: r.n for r in winners.groupBy("query_id").agg(F.count("*").alias("n")).collect()}
    queries = jobs._queries(spark, sf)
    lower_ids = (queries.groupBy("query_id").agg(F.min(F.col("text") == F.lower("text")).alias("ok"))
                 .filter("ok").select("query_id"))
    lowered = jobs.classify_place_lowercase_query(spark, sf).join(lower_ids, "query_id")
    assert _rows(lowered, "query_id", "place_name") == _rows(winners.join(lower_ids, "query_id"), "query_id",
                                                                "place_name")


def test_feed_reports_agree(spark, sf):
    check = jobs.check_post_lines(spark, sf).first()
    assert check.n_lines == check.n_good + check.n_short + check.n_bad_number
    assert check.n_good == jobs.ingest_post_lines(spark, sf).count()
    assert check.n_short + check.n_bad_number == jobs.quarantine_post_lines(spark, sf).count()
    assert tuple(jobs.sql_profile(spark, sf).first()) == tuple(jobs.corpus_profile(spark, sf).first())[:9]
