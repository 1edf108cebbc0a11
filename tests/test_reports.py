from pyspark.sql import functions as F

from geoscope.plans import quality, reports, timeline, users
from geoscope.schema import POST_SCHEMA
from tests.conftest import make_posts


def test_corpus_profile_mini(mini):
    row = reports.corpus_profile(mini).first()
    assert tuple(row) == (8, 6, 3, 6, 3, 18.5, -100.0, 60.0, 73.75, 10, 2)


def test_sql_profile_equals_corpus_profile(mini):
    assert tuple(reports.sql_profile(mini).first()) == tuple(reports.corpus_profile(mini).first())[:9]


def test_corpus_profile_empty(spark):
    row = reports.corpus_profile(spark.createDataFrame([], POST_SCHEMA)).first()
    assert tuple(row) == (0, 0, 0, 0, 0, None, None, None, None, None, None)


def test_profile_lines_order(mini):
    rows = reports.profile_lines(mini).orderBy("position").collect()
    assert [r.metric for r in rows][:3] == ["n_posts", "n_users", "n_countries"]
    assert [r.value for r in rows] == [8.0, 6.0, 3.0, 6.0, 3.0, 18.5, -100.0, 60.0, 73.75, 10.0, 2.0]


def test_posts_by_country_order(mini):
    rows = reports.posts_by_country(mini).orderBy("position").collect()
    assert [(r.country_name, r.n_posts, r.position) for r in rows] == [
        ("United States", 6, 1), ("India", 1, 2), ("Norway", 1, 3)]


def test_centroid_threshold(spark):
    rows = [dict(country_name="A", latitude=1.0, longitude=1.0) for _ in range(10)]
    rows += [dict(country_name="B", latitude=float(i), longitude=-float(i)) for i in range(11)]
    rows += [dict(country_name="B", latitude=None, longitude=None)]
    out = reports.country_centroids(make_posts(spark, rows)).collect()
    assert [(r.country_name, r.latitude, r.longitude) for r in out] == [("B", 5.0, -5.0)]


def test_local_hour_histogram_mini(mini):
    rows = sorted(tuple(r) for r in reports.local_hour_histogram(mini).collect())
    assert rows == [("India", 6, 1), ("Norway", 0, 1), ("United States", 18, 3), ("United States", 19, 3)]


def test_city_ranking_mini(mini):
    rows = reports.city_ranking(mini).orderBy("position").collect()
    assert [(r.place_name, r.n_posts) for r in rows] == [("Austin, TX", 2), ("Boston, MA", 2), ("Waco, TX", 1)]


def test_city_ranking_exact_keys(spark):
    posts = make_posts(spark, [
        dict(country_code="US", place_type="city", place_name="X"),
        dict(country_code="us", place_type="city", place_name="X"),
        dict(country_code="US", place_type="City", place_name="X"),
        dict(country_code="US", place_type="city", place_name="X "),
    ])
    rows = reports.city_ranking(posts).orderBy("position").collect()
    assert [(r.place_name, r.n_posts) for r in rows] == [("X", 1), ("X ", 1)]
    by_country = {(r.country_code, r.place_name): r.n_posts
                  for r in reports.city_ranking_by_country(posts).collect()}
    assert by_country == {("US", "X"): 1, ("US", "X "): 1, ("us", "X"): 1}


def test_place_namesakes_and_centroids(spark):
    rows = [dict(country_code="US", country_name="United States", place_name="Paris") for _ in range(11)]
    rows += [dict(country_code="FR", country_name="France", place_name="Paris", latitude=48.0) for _ in range(11)]
    posts = make_posts(spark, rows)
    ns = reports.place_namesakes(posts).collect()
    assert [(r.place_name, r.n_countries, r.country_codes, r.n_posts) for r in ns] == [
        ("Paris", 2, ["FR", "US"], 22)]
    cents = {(r.country_name, r.place_name): r.latitude for r in reports.place_centroids(posts).collect()}
    assert cents == {("United States", "Paris"): 0.0, ("France", "Paris"): 48.0}


def test_time_reports(spark):
    posts = make_posts(spark, [
        dict(country_name="A", utc_time=1704067200000, timezone_offset=3600),
        dict(country_name="A", utc_time=1704067200000, timezone_offset=3600),
        dict(country_name="A", utc_time=1704070800000, timezone_offset=0),
        dict(country_name="A", utc_time=1704070800, timezone_offset=None),
    ])
    peak = timeline.peak_local_hour(posts).collect()
    # Hours 1 (two rows) and 1 (one row) -> hour 1 with 3 rows; the null offset is left out.
    assert [(r.local_hour, r.n_posts, r.n_country) for r in peak] == [(1, 3, 3)]
    share = {r.local_hour: r.share for r in timeline.local_hour_share(posts).collect()}
    assert share == {1: 0.75, None: 0.25}
    span = timeline.time_span_by_country(posts).first()
    assert (span.first_utc_time, span.last_utc_time, span.n_before_2000) == (1704070800, 1704070800000, 1)
    days = {str(r.utc_date): r.n_posts for r in timeline.daily_posts_by_country(posts).collect()}
    assert days == {"2024-01-01": 3, "1970-01-20": 1}


def test_users(spark):
    posts = make_posts(spark, [
        dict(username="a", country_name="X"), dict(username="a", country_name="Y"),
        dict(username="a", country_name="Y"), dict(username="b", country_name="Z"),
        dict(username="b", country_name="Y"), dict(username="c", country_name="X"),
    ])
    home = {r.username: (r.country_name, r.n_posts, r.n_home, r.share)
            for r in users.user_home_country(posts).collect()}
    assert home == {"a": ("Y", 3, 2, 2 / 3), "b": ("Y", 2, 1, 0.5), "c": ("X", 1, 1, 1.0)}
    hist = {r.posts_per_user: r.n_users for r in users.posts_per_user_histogram(posts).collect()}
    assert hist == {3: 1, 2: 1, 1: 1}
    top = users.user_activity_ranking(posts, k=2).orderBy("position").collect()
    assert [(r.username, r.position) for r in top] == [("a", 1), ("b", 2)]


def test_user_ranking_tie_at_cutoff(spark):
    posts = make_posts(spark, [dict(username=u) for u in ["a", "b", "c"]])
    top = users.user_activity_ranking(posts, k=2).orderBy("position").collect()
    assert [r.username for r in top] == ["c", "b"]


def test_dedup(spark):
    posts = make_posts(spark, [dict(tweet_text="x"), dict(tweet_text="x"), dict(tweet_text="x", utc_time=1),
                               dict(tweet_text=None, latitude=None), dict(tweet_text=None, latitude=None)])
    copies = sorted(r.n_copies for r in quality.dedup_posts(posts).collect())
    assert copies == [1, 2, 2]
    s = quality.duplicate_summary(posts).first()
    assert tuple(s) == (5, 3, 2, 2)


def test_text_metrics(spark):
    posts = make_posts(spark, [dict(tweet_text="á  b\U0001F600"), dict(tweet_text=None)])
    rows = sorted(reports.post_text_metrics(posts).collect(), key=lambda r: r.tweet_text is None)
    assert (rows[0].n_chars, rows[0].n_code_points, rows[0].n_tokens) == (7, 6, 3)
    assert (rows[1].n_chars, rows[1].n_code_points, rows[1].n_tokens) == (None, None, None)
    stats = reports.text_stats_by_language(posts).first()
    assert (stats.n_posts, stats.total_chars, stats.total_tokens, stats.avg_chars, stats.max_chars) == (2, 7, 3, 3, 7)


def test_results_ignore_partitioning(mini):
    one = sorted(tuple(r) for r in reports.country_profile(mini.coalesce(1)).collect())
    many = sorted(tuple(r) for r in reports.country_profile(mini.repartition(7)).collect())
    assert one == many and len(one) == 3
    assert reports.local_hour_histogram(mini).agg(F.sum("n_posts")).first()[0] == 8


def test_named_post_operators(spark, mini):
    from geoscope.operators import posts as ops

    assert ops.filter_country(mini, "US").count() == 6
    assert ops.filter_country_place_type(mini, "US", "city").count() == 5
    counts = {r.language: r.n for r in ops.count_by_key(mini, "language").collect()}
    assert counts == {"en": 6, "es": 1, "no": 1}
    pairs = ops.count_by_keys(mini, ["country_code", "place_type"]).collect()
    assert len(pairs) == 4
    assert ops.having_count(ops.count_by_key(mini, "country_name"), "n", 1).count() == 1
    assert ops.distinct_values(mini, "username").count() == 6
    top = mini.select("place_name").distinct().orderBy("place_name").limit(2)
    assert ops.keep_places(mini, top).count() == 4


def test_user_travel_report(spark):
    posts = make_posts(spark, [
        dict(username="a", country_code="US"), dict(username="a", country_code="us"),
        dict(username="a", country_code="US"), dict(username="b", country_code="NO"),
        dict(username="c", country_code=None), dict(username="c", country_code="FR"),
    ])
    rows = [tuple(r) for r in users.user_travel_report(posts).collect()]
    assert rows == [("a", 2, ["US", "us"], 3)]


def test_same_answers_without_ansi_mode(spark, mini, mini_stops):
    from geoscope.plans import words

    def run():
        return (tuple(reports.corpus_profile(mini).first()),
                sorted(tuple(r) for r in reports.local_hour_histogram(mini).collect()),
                [tuple(r) for r in words.top_terms(mini, mini_stops).orderBy("position").collect()])

    ansi = run()
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert run() == ansi
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


def test_global_position_equals_single_window(spark, data_root):
    import random

    from geoscope.operators.ranking import global_position, with_position

    rng = random.Random(7)
    names = [None, "", "a", "ab", "abc", "b", "B", "é", "é", "\U0001F600", "zz", "z"] + [
        "".join(rng.choice("abcxyz") for _ in range(rng.randint(0, 4))) + str(i) for i in range(300)]
    rows = [(n, rng.choice([1, 1, 1, 2, 3, 7])) for n in names]
    counts = spark.createDataFrame(rows, "name string, n long")
    single = sorted((tuple(r) for r in with_position(counts, "n", "name").collect()), key=repr)
    assert sorted((tuple(r) for r in global_position(counts, "n", "name").collect()), key=repr) == single
    real = reports.city_counts(spark.read.parquet(f"{data_root}/sf0.01/geoposts.parquet"))
    assert (sorted(tuple(r) for r in global_position(real, "n_posts", "place_name").collect())
            == sorted(tuple(r) for r in with_position(real, "n_posts", "place_name").collect()))
