"""Account reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoscope.operators.ranking import top_k, with_position


def user_activity_ranking(posts: DataFrame, k: int = 100) -> DataFrame:
    """The k most active accounts with their distinct places and countries.

    The k greatest ``(n_posts, username)`` pairs; position is n_posts
    descending, then username descending.
    """
    per_user = posts.groupBy("username").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_distinct("place_name").alias("n_places"),
        F.count_distinct("country_name").alias("n_countries"),
    )
    best = top_k(per_user, "n_posts", "username", k, position_col="_p").drop("_p")
    return with_position(best, "n_posts", "username", name_descending=True)


def posts_per_user_histogram(posts: DataFrame) -> DataFrame:
    """How many accounts made each number of posts."""
    per_user = (posts.filter(F.col("username").isNotNull()).groupBy("username")
                .agg(F.count(F.lit(1)).alias("posts_per_user")))
    return per_user.groupBy("posts_per_user").agg(F.count(F.lit(1)).alias("n_users"))


def user_home_country(posts: DataFrame) -> DataFrame:
    """Per account, the country it posts from most, and the share of its posts there.

    Two aggregations, no window: counts per (user, country), then per user the
    country with the most rows (first name by code point on ties).
    """
    per_pair = (posts.filter(F.col("username").isNotNull()).groupBy("username", "country_name")
                .agg(F.count(F.lit(1)).alias("n")))
    candidate = F.when(F.col("country_name").isNotNull(),
                       F.struct((-F.col("n")).alias("neg"), F.col("country_name").alias("c")))
    per_user = per_pair.groupBy("username").agg(
        F.sum("n").alias("n_posts"),
        F.min(candidate).alias("home"),
    )
    n_home = F.coalesce(-F.col("home.neg"), F.lit(0)).cast("long")
    return per_user.select(
        "username",
        F.col("home.c").alias("country_name"),
        "n_posts",
        n_home.alias("n_home"),
        (n_home / F.col("n_posts")).alias("share"),
    )


def user_travel_report(posts: DataFrame) -> DataFrame:
    """Accounts posting from at least two distinct country codes (codes compared exactly).

    Per account: the number of distinct non-null codes, the codes sorted
    ascending, and all its rows.  Codes are first counted per (account, code),
    so the list collected per account is bounded by the number of codes.
    """
    per_code = (posts.filter(F.col("username").isNotNull()).groupBy("username", "country_code")
                .agg(F.count(F.lit(1)).alias("_n")))
    per_user = per_code.groupBy("username").agg(
        F.count("country_code").alias("n_countries"),
        F.array_sort(F.collect_list("country_code")).alias("country_codes"),
        F.sum("_n").alias("n_posts"),
    )
    return per_user.filter(F.col("n_countries") >= 2)
