"""Cheaper, bounded-memory forms of the reports for very large corpora.

Distinct counts use HyperLogLog sketches; heavy hitters use Spark's
frequent-items sketch.  Sketches are built per task, merged within groups of
tasks, then once more, so memory stays fixed however many rows or distinct
values arrive, and no single task reads a sketch from every other.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoscope.operators.ranking import with_position
from geoscope.operators.terms import report_terms
from geoscope.plans.reports import PROFILE_DISTINCTS, PROFILE_METRICS, _additive_stats, us_cities

# Base-2 logarithm of a distinct-count sketch's registers: a standard error of about 0.8%.
REGISTERS_LOG2 = 14
# Groups of tasks whose sketches are merged first.
MERGE_GROUPS = 256
# Counters kept by the frequent-items sketch (Spark allows up to 1,000,000).  Such a sketch
# with M counters over N items errs by at most about 3.5 * N / M, here about 0.005% of N,
# well inside the 0.1% the reports promise; tests/test_approx.py checks it on real tables.
SKETCH_ITEMS = 65_536


def _in_groups(df: DataFrame) -> DataFrame:
    return df.withColumn("_group", F.spark_partition_id() % MERGE_GROUPS)


def approx_top_items(df: DataFrame, col: str, k: int, max_items: int = SKETCH_ITEMS) -> DataFrame:
    """One row with the ``k`` most frequent values and their estimated counts: ``_top array<struct<item, count>>``."""
    size = F.lit(max_items)
    sketches = _in_groups(df).groupBy("_group").agg(F.call_function("approx_top_k_accumulate", F.col(col), size).alias("_sketch"))
    merged = sketches.agg(F.call_function("approx_top_k_combine", F.col("_sketch"), size).alias("_sketch"))
    return merged.select(F.call_function("approx_top_k_estimate", F.col("_sketch"), F.lit(k)).alias("_top"))


def approx_distinct(df: DataFrame, columns: dict[str, str], keys: tuple[str, ...] = ()) -> DataFrame:
    """Rows ``n_posts`` and estimated distinct values per ``keys``: ``columns`` names each count and its column."""
    # The sketches ignore empty strings, which count as a value here.
    sketch = lambda c: F.hll_sketch_agg(F.concat(F.lit("_"), F.col(c)), F.lit(REGISTERS_LOG2))
    sketches = _in_groups(df).groupBy(*keys, "_group").agg(F.count(F.lit(1)).alias("_n"), *(sketch(c).alias(name) for name, c in columns.items()))
    return sketches.groupBy(*keys).agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("n_posts"), *(
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(name)), F.lit(0)).alias(name) for name in columns))


def approx_corpus_profile(posts: DataFrame) -> DataFrame:
    """The corpus profile with sketched distinct counts; all other values exact."""
    sketches = approx_distinct(posts, PROFILE_DISTINCTS).drop("n_posts")
    return _additive_stats(posts).crossJoin(sketches).select(*PROFILE_METRICS)


def approx_distinct_users_by_country(posts: DataFrame) -> DataFrame:
    """Exact posts and sketched distinct accounts per country."""
    return approx_distinct(posts, {"n_users": "username"}, ("country_name",))


def _ranked_items(sketch_row: DataFrame, name: str, count_col: str) -> DataFrame:
    items = sketch_row.select(F.explode("_top").alias("t")).select(
        F.col("t.item").alias(name), F.col("t.count").cast("long").alias(count_col))
    return with_position(items, count_col, name)


def approx_top_terms(posts: DataFrame, stop_words: DataFrame, country: str = "US", k: int = 10,
                     min_len: int = 2, max_items: int = SKETCH_ITEMS) -> DataFrame:
    """The k commonest lower-cased words of a country's posts from a frequent-items sketch."""
    terms = report_terms(posts.filter(F.col("country_code") == country), stop_words, lower=True, min_len=min_len)
    return _ranked_items(approx_top_items(terms, "term", k, max_items), "term", "n")


def approx_city_ranking(posts: DataFrame, country: str = "US", place_type: str = "city", k: int = 1000,
                        max_items: int = SKETCH_ITEMS) -> DataFrame:
    """Busy cities of a country with estimated post counts, from a frequent-items sketch.

    ``k`` = 1000 reports every city above 0.2% of the country's city posts.
    """
    cities = us_cities(posts, country, place_type).select("place_name")
    return _ranked_items(approx_top_items(cities, "place_name", k, max_items), "place_name", "n_posts")
