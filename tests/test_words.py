from geoscope.plans import words
from tests.conftest import make_posts


def test_top_terms_mini(mini, mini_stops):
    rows = words.top_terms(mini, mini_stops).orderBy("position").collect()
    assert [(r.term, r.n) for r in rows] == [("coffee", 4), ("good", 4), ("day", 1), ("día", 1)]


def test_top_terms_cutoff_prefers_later_term(spark, mini_stops):
    text = " ".join(f"t{i:02d}" for i in range(1, 13))
    posts = make_posts(spark, [dict(country_code="US", tweet_text=text)])
    rows = words.top_terms(posts, mini_stops).orderBy("position").collect()
    assert [r.term for r in rows] == [f"t{i:02d}" for i in range(3, 13)]


def test_emoji_counts_two_units(spark, mini_stops):
    posts = make_posts(spark, [dict(country_code="US", tweet_text="\U0001F600 x é")])
    assert [r.term for r in words.top_terms(posts, mini_stops).collect()] == ["\U0001F600"]


def test_stop_entries_are_exact(spark):
    stops = spark.createDataFrame([("The",), ("and ",), ("",)], "term string")
    posts = make_posts(spark, [dict(country_code="US", tweet_text="The the and ok")])
    terms = {r.term: r.n for r in words.top_terms(posts, stops).collect()}
    assert terms == {"the": 2, "and": 1, "ok": 1}


def test_top_city_terms_lines_mini(mini, mini_stops):
    lines = words.city_term_lines(words.top_city_terms(mini, mini_stops)).orderBy("position").collect()
    assert [r.line for r in lines] == [
        "Boston, MA\t2\tcoffee\t2\tgood\t1\tThe\t1",
        "Austin, TX\t2\tcoffee\t2\tgood\t1\tday\t1\tGood\t1",
        "Waco, TX\t1",
    ]


def test_top_city_terms_lowercase_mini(mini, mini_stops):
    rows = words.top_city_terms(mini, mini_stops, lower=True).collect()
    boston = sorted((r.rank, r.term, r.n) for r in rows if r.place_name == "Boston, MA")
    assert boston == [(1, "coffee", 2), (2, "good", 1)]
    austin = sorted((r.rank, r.term, r.n) for r in rows if r.place_name == "Austin, TX")
    assert austin == [(1, "good", 2), (2, "coffee", 2), (3, "day", 1)]


def test_city_cutoff_prefers_later_name(spark, mini_stops):
    posts = make_posts(spark, [dict(country_code="US", place_name=f"c{i}", tweet_text="zz") for i in range(1, 7)])
    rows = words.city_term_lines(words.top_city_terms(posts, mini_stops)).orderBy("position").collect()
    assert [r.place_name for r in rows] == ["c6", "c5", "c4", "c3", "c2"]


def test_term_tables_agree(mini, mini_stops):
    tf = {r.term: r.n for r in words.term_frequencies(mini.filter("country_code = 'US'"), mini_stops).collect()}
    assert tf["coffee"] == 4 and "x" not in tf and "the" not in tf
    df = {r.term: r.n_posts for r in words.term_document_frequency(mini).collect()}
    assert df["good"] == 3 and df["coffee"] == 4 and df[""] == 1
    per_city = words.top_terms_per_city(mini, mini_stops).collect()
    assert {r.place_name for r in per_city} == {"Austin, TX", "Boston, MA"}
    vocab = {r.country_name: (r.n_terms, r.n_occurrences) for r in words.vocabulary_by_country(mini, mini_stops).collect()}
    assert vocab["United States"] == (4, 10)
    pt = words.post_terms(mini).filter("username = 'cy' AND utc_time = 1704069000000").orderBy("token_index").collect()
    assert [(r.token_index, r.term) for r in pt] == [(0, "The"), (1, ""), (2, "coffee")]


def test_hashtag_ranking(spark):
    posts = make_posts(spark, [
        dict(country_code="US", tweet_text="#Go #go #go, # x"),
        dict(country_code="US", tweet_text="#b #a"),
        dict(country_code="NO", tweet_text="#ski"),
    ])
    rows = sorted((r.country_code, r.hashtag, r.n, r.position) for r in words.hashtag_ranking(posts, k=3).collect())
    assert rows == [("NO", "#ski", 1, 1), ("US", "#b", 1, 2), ("US", "#go", 2, 1), ("US", "#go,", 1, 3)]
