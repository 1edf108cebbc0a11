"""Words that stand out, and copied wordings.  The posts are made up for these tests."""

import math
import re

import pytest

from geoscope.plans import quality, trends
from tests.conftest import make_posts

DAY = 86_400_000


def test_missing_days_count_as_zero(spark, mini_stops):
    rows = [(0, "a1", "rain the"), (0, "a1", "rain"), (0, "a2", "Rain"), (6, "a1", "rain"), (7, "a1", "rain sun"), (7, "a2", "rain"), (8, "a1", "rain")]
    posts = make_posts(spark, [dict(utc_time=d * DAY + 1, username=u, tweet_text=t) for d, u, t in rows])
    found = {(r.utc_date.day - 1, r.term): (r.n_users, r.usual, r.score, r.position) for r in trends.trending_terms(posts, mini_stops).collect()}
    score = lambda n, usual: (n, pytest.approx(usual), pytest.approx((n - usual) / math.sqrt(usual + 1)))
    assert found == {(0, "rain"): (*score(2, 0), 1), (6, "rain"): (*score(1, 2 / 7), 1), (7, "rain"): (*score(2, 3 / 7), 1),
                     (7, "sun"): (*score(1, 0), 2), (8, "rain"): (*score(1, 3 / 7), 1)}


def test_words_of_one_city_and_of_all(spark, mini_stops):
    rows = [("X", "sea fog the"), ("X", "sea sea"), ("X", "fog"), ("Y", "fog hill"), ("Y", "fog"), ("Y", "")]
    posts = make_posts(spark, [dict(country_code="US", place_name=c, tweet_text=t) for c, t in rows])
    found = {(r.place_name, r["rank"]): (r.term, r.n_posts, r.n_elsewhere, r.score) for r in trends.distinctive_city_terms(posts, mini_stops).collect()}
    assert {k: v[:3] for k, v in found.items()} == {("X", 1): ("sea", 2, 0), ("Y", 1): ("hill", 1, 0)}
    assert found["X", 1][3] == pytest.approx(2 * (2 * math.log(2 / 1) + 1 * math.log(1 / 2) + 3 * math.log(3 / 2)))
    alone = posts.filter("place_name = 'X'")
    assert trends.distinctive_city_terms(alone, mini_stops).count() == 0


def test_wordings_without_mentions_and_links(spark):
    rows = [("a", "Buy  NOW @you https://t.example/1"), ("b", "@me buy now"), ("b", "buy now http://x"), ("c", "now buy"), ("d", "now buy!"), ("a", "@x"), ("b", ""), ("e", "solo"), ("e", "solo")]
    posts = make_posts(spark, [dict(username=u, tweet_text=t, utc_time=i, country_name=u) for i, (u, t) in enumerate(rows)])
    assert [tuple(r) for r in quality.copied_texts(posts).collect()] == [("buy now", 3, 2, 2, 0, 2)]


def test_cleaned_posts_stay_as_they_are(spark):
    rows = [dict(place_name=" X", country_name="N", country_code="nn", latitude=1.0), dict(place_name="X", country_name="", country_code="NN", latitude=1.0),
            dict(place_name="X ", country_name="N ", country_code="NN", latitude=1.0, place_type="City"), dict(place_name="Y", country_name="", country_code=""),
            dict(place_name="Z", country_name="N", country_code="NN", utc_time=1_700_000_000), dict(place_name="Z", country_name="M", country_code="MM", latitude=99.0, longitude=5.0),
            dict(place_name="Z", country_name=" ", country_code="NN", latitude=float("nan"))]
    once = quality.clean_posts(make_posts(spark, rows))
    found = {(r.place_name, r.country_name, r.country_code, r.utc_time, r.latitude, r.longitude): r.n_rows for r in once.collect()}
    assert found == {("X", "N", "NN", 0, 1.0, 0.0): 3, ("Y", "", "", 0, None, None): 1, ("Z", "N", "NN", 1_700_000_000_000, None, None): 1,
                     ("Z", "M", "MM", 0, None, None): 1, ("Z", "", "NN", 0, None, None): 1}
    again = quality.clean_posts(once)
    assert sorted(map(repr, again.drop("n_rows").collect())) == sorted(map(repr, once.drop("n_rows").collect()))


def test_phrases_count_accounts_once(spark):
    rows = [("a", "New  York is big"), ("a", "new york"), ("b", "new york so"), ("c", "is big new"), ("d", "so is"), ("d", ""), ("d", "   ")]
    found = trends.common_phrases(make_posts(spark, [dict(username=u, tweet_text=t) for u, t in rows])).collect()
    # Eight uses: new york 2, is big 2, york is, york so, big new, so is.
    llr = 2 * (2 * math.log(2 * 8 / (2 * 2)) + 6 * math.log(6 * 8 / (6 * 6)))
    assert [(r.first, r.second, r.n_users, r.position) for r in found] == [("is", "big", 2, 1), ("new", "york", 2, 2)]
    assert all(r.score == pytest.approx(llr) for r in found)


def test_crowds_stand_out_from_the_weeks_around(spark, mini_stops):
    quiet = [dict(place_name="P", utc_time=d * DAY, username="u", tweet_text="hm") for d in (7, 14, 21, 28, 42)]
    crowd = [dict(place_name="P", utc_time=35 * DAY - 1, timezone_offset=1, username=f"u{i}", tweet_text="the GOAL" if i else "the rain rain") for i in range(7)]
    # Three comparison dates only.
    early = [dict(place_name="Q", utc_time=0, username=f"u{i}") for i in range(9)]
    found = trends.local_events(make_posts(spark, quiet + crowd * 2 + early[:1] + [dict(r, utc_time=70 * DAY) for r in early]), mini_stops).collect()
    assert [(r.place_name, r.local_date.isoformat(), r.n_users, r.usual, r.term) for r in found] == [("P", "1970-02-05", 7, pytest.approx(5 / 5), "goal")]


def test_phrases_of_a_language_are_ranked_apart_first(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = trends.common_phrases(make_posts(spark, [dict(tweet_text="so is it")]))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # What is dealt by language are the phrases that each task has ranked first.
    assert re.search(r"Exchange hashpartitioning\(language#\d+, \d+\)[^\n]*\n[^\n]*WindowGroupLimit", plan)
