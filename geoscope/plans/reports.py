"""Corpus, country and city reports over typed posts.

Every report is one lazy plan: a projection that Catalyst prunes down to the
columns it needs (and pushes filters into the Parquet scan), a hash
aggregation with a map-side partial step, and, for ranked reports, an
ordering of the aggregated keys.  Repeated rows count every time; keys are
compared exactly (case, spaces and Unicode form matter).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoscope.functions.clock import local_hour
from geoscope.functions.text import code_point_length, token_count, utf16_length
from geoscope.operators.posts import filter_country_place_type, having_count
from geoscope.operators.ranking import global_position, with_position
from geoscope.sources.sinks import register_view, write_lines, write_tsv

PROFILE_METRICS = [
    "n_posts", "n_users", "n_countries", "n_places", "n_languages",
    "min_lat", "min_lon", "max_lat", "max_lon", "avg_chars", "avg_words",
]


def truncated_mean(total: Column, n: Column) -> Column:
    """``total`` divided by ``n``, truncated toward zero, in exact integer arithmetic; null when n = 0."""
    return F.when(n > 0, ((total - F.pmod(total, n)) / n).cast("long"))


def _text_sizes(posts: DataFrame, *keep) -> DataFrame:
    return posts.select(*keep, utf16_length("tweet_text").alias("_chars"), token_count("tweet_text").alias("_words"))


def _additive_stats(posts: DataFrame, *keys) -> DataFrame:
    """Rows, coordinate extremes and text totals: partial-aggregated sums and extremes."""
    sized = _text_sizes(posts, *keys, "latitude", "longitude")
    agg = sized.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.min("latitude").alias("min_lat"),
        F.min("longitude").alias("min_lon"),
        F.max("latitude").alias("max_lat"),
        F.max("longitude").alias("max_lon"),
        F.sum("_chars").alias("_sum_chars"),
        F.sum("_words").alias("_sum_words"),
    )
    n = F.col("n_posts")
    return agg.select(
        *keys, "n_posts", "min_lat", "min_lon", "max_lat", "max_lon",
        truncated_mean(F.coalesce(F.col("_sum_chars"), F.lit(0)), n).alias("avg_chars"),
        truncated_mean(F.coalesce(F.col("_sum_words"), F.lit(0)), n).alias("avg_words"),
    )


def _distinct_counts(posts: DataFrame, columns: dict, *keys) -> DataFrame:
    """Exact distinct non-null counts of several columns in one aggregation."""
    return posts.groupBy(*keys).agg(*[F.count_distinct(c).alias(name) for name, c in columns.items()])


PROFILE_DISTINCTS = {"n_users": "username", "n_countries": "country_name", "n_places": "place_name",
                     "n_languages": "language"}


def corpus_profile(posts: DataFrame) -> DataFrame:
    """Eleven statistics of the whole corpus.

    Exact distinct counts of users, countries, places and languages; the
    independent extremes of latitude and longitude; mean UTF-16 length and
    mean token count per post, truncated to integers.  Empty input gives zero
    counts and null extremes and means.

    The additive statistics and the distinct counts are two aggregations
    over disjoint columns, joined on their single rows: the multi-distinct
    rewrite (one copy of each row per distinct column) then carries only the
    four key columns, not the sums and extremes.
    """
    additive = _additive_stats(posts)
    distinct = _distinct_counts(posts, PROFILE_DISTINCTS)
    return additive.crossJoin(distinct).select(*PROFILE_METRICS)


def profile_lines(posts: DataFrame) -> DataFrame:
    """The corpus profile as eleven ``(position, metric, value)`` rows in report order."""
    prof = corpus_profile(posts)
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for i, m in enumerate(PROFILE_METRICS)
    ])
    return prof.select(F.inline(rows))


def write_corpus_profile(posts: DataFrame, path: str) -> None:
    """Writes the eleven profile values as unlabelled lines, in report order, to one file.

    Counts are written as integers and coordinates as doubles; a null value is an empty line.
    """
    write_profile(corpus_profile(posts), path)


def write_profile(prof: DataFrame, path: str) -> None:
    """Writes a computed profile as eleven lines."""
    rows = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.col(m).cast("string").alias("value"))
                     for i, m in enumerate(PROFILE_METRICS)])
    write_tsv(prof.select(F.inline(rows)), ["value"], path, order_by=["position"])


def country_profile(posts: DataFrame) -> DataFrame:
    """The corpus profile per exact ``country_name`` (null forms one group)."""
    distincts = {k: v for k, v in PROFILE_DISTINCTS.items() if k != "n_countries"}
    additive = _additive_stats(posts, "country_name")
    distinct = _distinct_counts(posts, distincts, "country_name")
    joined = additive.join(distinct, additive["country_name"].eqNullSafe(distinct["country_name"]))
    return joined.select(additive["country_name"], "n_posts", *distincts, "min_lat", "min_lon", "max_lat",
                         "max_lon", "avg_chars", "avg_words")


def sql_profile(posts: DataFrame, view: str = "tweets") -> DataFrame:
    """The first nine profile statistics from one SQL query over a global temporary view.

    The distinct counts and the plain aggregates are two one-row subqueries
    over disjoint columns, so the multi-distinct rewrite copies only the
    four key columns.
    """
    qualified = register_view(posts, view)
    return posts.sparkSession.sql(f"""
        SELECT a.n_posts, d.n_users, d.n_countries, d.n_places, d.n_languages,
               a.min_lat, a.min_lon, a.max_lat, a.max_lon
        FROM (SELECT count(country_name)            AS n_posts,
                     CAST(min(latitude) AS DOUBLE)  AS min_lat,
                     CAST(min(longitude) AS DOUBLE) AS min_lon,
                     CAST(max(latitude) AS DOUBLE)  AS max_lat,
                     CAST(max(longitude) AS DOUBLE) AS max_lon
              FROM {qualified}) AS a
        CROSS JOIN
             (SELECT count(DISTINCT username)     AS n_users,
                     count(DISTINCT country_name) AS n_countries,
                     count(DISTINCT place_name)   AS n_places,
                     count(DISTINCT language)     AS n_languages
              FROM {qualified}) AS d
    """)


def posts_by_country(posts: DataFrame) -> DataFrame:
    """Posts per exact country name, with position by count desc, then name."""
    counts = posts.groupBy("country_name").agg(F.count(F.lit(1)).alias("n_posts"))
    return global_position(counts, "n_posts", "country_name")


def write_posts_by_country(result: DataFrame, path: str) -> None:
    """Writes ``country_name TAB n_posts`` lines in position order to one file."""
    write_tsv(result, ["country_name", "n_posts"], path, order_by=["position"])


def country_centroids(posts: DataFrame, more_than: int = 10) -> DataFrame:
    """Mean latitude and longitude of countries with more than ``more_than`` rows.

    Plain arithmetic means in double precision over non-null values; the
    threshold counts every row.  No wrap-around: 179 and -179 average to 0.
    """
    agg = posts.groupBy("country_name").agg(
        F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"),
        F.count(F.lit(1)).alias("_n"),
    )
    return having_count(agg, "_n", more_than).drop("_n")


def write_country_centroids(result: DataFrame, path: str) -> None:
    write_tsv(result, ["country_name", "latitude", "longitude"], path)


def place_centroids(posts: DataFrame, more_than: int = 10) -> DataFrame:
    """Mean position of each (country, place) with more than ``more_than`` rows; namesakes stay apart."""
    agg = posts.groupBy("country_name", "place_name").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"),
    )
    return having_count(agg, "n_posts", more_than)


def local_hour_histogram(posts: DataFrame) -> DataFrame:
    """Posts per (country, local hour); the hour uses each post's own UTC offset."""
    return (posts.select("country_name", local_hour().alias("local_hour"))
            .groupBy("country_name", "local_hour").agg(F.count(F.lit(1)).alias("n_posts")))


def write_local_hour_histogram(result: DataFrame, path: str) -> None:
    write_tsv(result, ["country_name", "local_hour", "n_posts"], path)


def us_cities(posts: DataFrame, country: str = "US", place_type: str = "city") -> DataFrame:
    """Rows whose country code and place type equal the given values exactly."""
    return filter_country_place_type(posts, country, place_type)


def city_counts(posts: DataFrame, country: str = "US", place_type: str = "city") -> DataFrame:
    """Posts per exact place name among the given country's cities."""
    return (us_cities(posts, country, place_type).groupBy("place_name")
            .agg(F.count(F.lit(1)).alias("n_posts")))


def city_ranking(posts: DataFrame, country: str = "US", place_type: str = "city") -> DataFrame:
    """All cities of a country by post count, with position (count desc, name asc)."""
    return global_position(city_counts(posts, country, place_type), "n_posts", "place_name")


def write_city_ranking(result: DataFrame, path: str) -> None:
    write_tsv(result, ["place_name", "n_posts"], path, order_by=["position"])


def city_ranking_by_country(posts: DataFrame, place_type: str = "city") -> DataFrame:
    """Cities ranked by posts within every exact country code."""
    counts = (posts.filter(F.col("place_type") == place_type)
              .groupBy("country_code", "place_name").agg(F.count(F.lit(1)).alias("n_posts")))
    return with_position(counts, "n_posts", "place_name", group_cols=["country_code"])


def distinct_users_by_city(posts: DataFrame, country: str = "US", place_type: str = "city") -> DataFrame:
    """Posts and distinct accounts per city of a country."""
    return us_cities(posts, country, place_type).groupBy("place_name").agg(
        F.count(F.lit(1)).alias("n_posts"), F.count_distinct("username").alias("n_users"))


def language_profile(posts: DataFrame) -> DataFrame:
    """Posts, distinct users and distinct countries per exact language tag."""
    return posts.groupBy("language").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_distinct("username").alias("n_users"),
        F.count_distinct("country_name").alias("n_countries"),
    )


def posts_by_country_place_type(posts: DataFrame) -> DataFrame:
    """Posts per (country, place type), both exact."""
    return posts.groupBy("country_name", "place_type").agg(F.count(F.lit(1)).alias("n_posts"))


def place_namesakes(posts: DataFrame) -> DataFrame:
    """Place names used with at least two distinct country codes."""
    per_code = posts.groupBy("place_name", "country_code").agg(F.count(F.lit(1)).alias("_n"))
    per_place = per_code.groupBy("place_name").agg(
        F.count("country_code").alias("n_countries"),
        F.array_sort(F.collect_list("country_code")).alias("country_codes"),
        F.sum("_n").alias("n_posts"),
    )
    return per_place.filter(F.col("n_countries") >= 2)


def text_stats_by_language(posts: DataFrame) -> DataFrame:
    """Post length statistics per exact language tag (UTF-16 units and single-space tokens)."""
    agg = _text_sizes(posts, "language").groupBy("language").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.coalesce(F.sum("_chars"), F.lit(0)).alias("total_chars"),
        F.coalesce(F.sum("_words"), F.lit(0)).alias("total_tokens"),
        F.max("_chars").alias("max_chars"),
    )
    return agg.select(
        "language", "n_posts", "total_chars", "total_tokens",
        truncated_mean(F.col("total_chars"), F.col("n_posts")).alias("avg_chars"),
        truncated_mean(F.col("total_tokens"), F.col("n_posts")).alias("avg_words"),
        "max_chars",
    )


def post_text_metrics(posts: DataFrame) -> DataFrame:
    """Per post: UTF-16 length, code-point length and token count of its text."""
    return posts.select(
        "utc_time", "username", "place_name", "tweet_text",
        utf16_length("tweet_text").alias("n_chars"),
        code_point_length("tweet_text").alias("n_code_points"),
        token_count("tweet_text").alias("n_tokens"),
    )


def write_profile_lines(result: DataFrame, path: str) -> None:
    write_lines(result.withColumn("line", F.col("value").cast("string")), path, "line", order_by=["position"])
