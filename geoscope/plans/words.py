"""Word reports: term counts, top-k words overall, per country and per city.

Tokens are single-space splits of the post text (optionally lower-cased),
at least ``min_len`` UTF-16 units long, and equal to no stop entry exactly.
Occurrences are counted with a map-side partial aggregation; top-k uses
``TakeOrderedAndProject`` and per-group top-k a ``WindowGroupLimit``, so
neither sorts the full count table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoscope.operators.posts import keep_places
from geoscope.operators.ranking import top_k, top_k_per_group, with_position
from geoscope.operators.terms import document_terms, explode_terms, filter_terms, report_terms, term_counts
from geoscope.plans.reports import city_counts, us_cities
from geoscope.sources.sinks import guard_text, write_lines, write_tsv
from geoscope.sources.workdir import new_work_dir


def term_frequencies(posts: DataFrame, stop_words: DataFrame, lower: bool = True, min_len: int = 2) -> DataFrame:
    """Occurrences of every surviving term over all posts."""
    return term_counts(report_terms(posts, stop_words, lower=lower, min_len=min_len))


def top_terms(posts: DataFrame, stop_words: DataFrame, country: str = "US", k: int = 10,
              min_len: int = 2) -> DataFrame:
    """The k commonest lower-cased words of a country's posts (any place type).

    Keeps the k greatest ``(n, term)`` pairs, so the later term wins a tie at
    the cut-off; position is n descending, then term ascending.
    """
    posts_c = posts.filter(F.col("country_code") == country)
    return top_k(term_frequencies(posts_c, stop_words, True, min_len), "n", "term", k)


def write_top_terms(result: DataFrame, path: str) -> None:
    write_tsv(result, ["term", "n"], path, order_by=["position"])


def top_terms_by_country(posts: DataFrame, stop_words: DataFrame, k: int = 10, min_len: int = 2) -> DataFrame:
    """The k commonest lower-cased words of every exact country code."""
    counts = term_counts(report_terms(posts, stop_words, keys=["country_code"], lower=True, min_len=min_len),
                         keys=["country_code"])
    ranked = top_k_per_group(counts, ["country_code"], "n", "term", k, rank_col="_r").drop("_r")
    return with_position(ranked, "n", "term", group_cols=["country_code"])


def city_term_frequencies(posts: DataFrame, stop_words: DataFrame, country: str = "US", place_type: str = "city",
                          lower: bool = False, min_len: int = 2) -> DataFrame:
    """Occurrences per (city, term) for a country's cities; case kept by default."""
    cities = us_cities(posts, country, place_type)
    return term_counts(report_terms(cities, stop_words, keys=["place_name"], lower=lower, min_len=min_len),
                       keys=["place_name"])


def top_terms_per_city(posts: DataFrame, stop_words: DataFrame, country: str = "US", place_type: str = "city",
                       k: int = 10, min_len: int = 2, lower: bool = False) -> DataFrame:
    """The k commonest words of every city, ranked by (n, term) descending."""
    counts = city_term_frequencies(posts, stop_words, country, place_type, lower, min_len)
    return top_k_per_group(counts, ["place_name"], "n", "term", k).select(
        "place_name", F.col("rank").cast("int").alias("rank"), "term", "n")


def top_city_terms(posts: DataFrame, stop_words: DataFrame, country: str = "US", place_type: str = "city",
                   n_cities: int = 5, k: int = 10, min_len: int = 2, lower: bool = False) -> DataFrame:
    """The busiest cities, each with its post count and its k commonest words.

    Cities are the ``n_cities`` greatest ``(n_posts, place_name)`` pairs.
    They are found and stored first, and only their posts are tokenised.  A
    city with no surviving word keeps one row with null rank, term and n.
    """
    spark = posts.sparkSession
    path = new_work_dir(spark, "busiest_cities")
    (city_counts(posts, country, place_type).orderBy(F.desc("n_posts"), F.desc("place_name")).limit(n_cities)
     .write.parquet(path))
    listed = spark.read.parquet(path)
    cities = keep_places(us_cities(posts, country, place_type), listed)
    terms = term_counts(report_terms(cities, stop_words, keys=["place_name"], lower=lower, min_len=min_len),
                        keys=["place_name"])
    ranked = top_k_per_group(terms, ["place_name"], "n", "term", k)
    return (listed.join(ranked, "place_name", "left")
            .select("place_name", "n_posts", F.col("rank").cast("int").alias("rank"), "term", "n"))


def city_term_lines(top: DataFrame) -> DataFrame:
    """One tab-separated line per city of a busiest-city word report.

    ``place_name TAB n_posts`` then ``TAB term TAB n`` per kept rank; position
    1.. in city order (busiest first, later name first on ties).  The terms of
    a city are at most k, so collecting them per city is bounded.  Fails on a
    city or term holding a tab or line break.
    """
    per_city = guard_text(top, ["place_name", "term"]).groupBy("place_name", "n_posts").agg(
        F.array_sort(F.collect_list(F.when(F.col("rank").isNotNull(),
                                           F.struct("rank", "term", "n")))).alias("_terms"))
    pairs = F.transform(F.col("_terms"), lambda t: F.concat_ws("\t", t["term"], t["n"].cast("string")))
    line = F.concat_ws("\t", F.col("place_name"), F.col("n_posts").cast("string"), F.array_join(pairs, "\t"))
    line = F.when(F.size("_terms") > 0, line).otherwise(
        F.concat_ws("\t", F.col("place_name"), F.col("n_posts").cast("string")))
    ranked = with_position(per_city.select("place_name", "n_posts", line.alias("line")), "n_posts", "place_name",
                           name_descending=True)
    return ranked.select(F.col("position").cast("int").alias("position"), "place_name", "line")


def write_city_term_lines(lines: DataFrame, path: str) -> None:
    write_lines(lines, path, "line", order_by=["position"])


def vocabulary_by_country(posts: DataFrame, stop_words: DataFrame, min_len: int = 2) -> DataFrame:
    """Per country: distinct surviving lower-cased words and their total occurrences."""
    counts = term_counts(report_terms(posts, stop_words, keys=["country_name"], lower=True, min_len=min_len),
                         keys=["country_name"])
    return counts.groupBy("country_name").agg(
        F.count(F.lit(1)).alias("n_terms"), F.sum("n").alias("n_occurrences"))


def term_document_frequency(posts: DataFrame) -> DataFrame:
    """Per lower-cased token, the number of posts containing it (no stop list or length filter)."""
    return document_terms(posts).groupBy("term").agg(F.count(F.lit(1)).alias("n_posts"))


def post_terms(posts: DataFrame) -> DataFrame:
    """One row per token occurrence of every post, case kept, with its 0-based index."""
    return explode_terms(posts, keys=["utc_time", "username", "country_code", "place_name"],
                         with_index=True).select(
        "utc_time", "username", "country_code", "place_name",
        F.col("token_index").cast("int").alias("token_index"), "term")


def hashtag_ranking(posts: DataFrame, k: int = 10) -> DataFrame:
    """The k commonest hashtags of every exact country code.

    Hashtags are lower-cased tokens (single-space split, trailing empty tokens
    dropped) that start with ``#`` and are at least 2 UTF-16 units long;
    attached punctuation stays part of the token.  Per country the k greatest
    ``(n, hashtag)`` pairs are kept, the later tag winning a tie at the
    cut-off; position orders n descending, then the tag ascending.
    """
    # Only posts holding a '#' can contribute, so the rest are dropped before tokenising.
    tagged = posts.filter(F.col("tweet_text").contains("#"))
    tags = filter_terms(explode_terms(tagged, keys=["country_code"], lower=True), None, 2).filter(
        F.col("term").startswith("#"))
    counts = term_counts(tags, keys=["country_code"])
    ranked = top_k_per_group(counts, ["country_code"], "n", "term", k, rank_col="_r").drop("_r")
    return with_position(ranked, "n", "term", group_cols=["country_code"]).select(
        "country_code", F.col("term").alias("hashtag"), "n", "position")
