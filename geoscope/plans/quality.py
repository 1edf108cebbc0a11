"""Data quality: repaired posts, exact repeated posts, and wordings that several accounts post."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoscope.functions.geo import has_position
from geoscope.functions.text import lowercase, tokenize
from geoscope.schema import POST_COLUMNS
from geoscope.sources.workdir import stored


def dedup_posts(posts: DataFrame) -> DataFrame:
    """One row per distinct post (all 13 columns, nulls equal) with its number of copies."""
    return posts.groupBy(*POST_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))


def duplicate_summary(posts: DataFrame) -> DataFrame:
    """Rows, distinct rows, repeats and rows that occur more than once, from one aggregation."""
    typed = dict(posts.dtypes)
    # Equal posts have equal digests, so whole posts need not move; -0.0 counts as 0.0.
    values = [F.when(F.col(c) == 0.0, 0.0).otherwise(F.col(c)).alias(c) if typed[c] == "double" else F.col(c) for c in POST_COLUMNS]
    digest = F.unhex(F.sha2(F.to_json(F.struct(*values), {"ignoreNullFields": "false"}), 256))
    copies = posts.groupBy(digest.alias("digest")).agg(F.count(F.lit(1)).alias("n_copies"))
    summary = copies.agg(
        F.coalesce(F.sum("n_copies"), F.lit(0)).cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.count_if(F.col("n_copies") > 1).alias("n_repeated_groups"),
    )
    return summary.select("n_rows", "n_distinct", (F.col("n_rows") - F.col("n_distinct")).alias("n_repeats"),
                          "n_repeated_groups")


def copied_texts(posts: DataFrame, min_users: int = 2) -> DataFrame:
    """Wordings posted by at least ``min_users`` accounts, with their posts, accounts, countries and time span.

    A wording is the lower-cased text without mentions, links and repeated
    spaces.  Groups form on its digest; only the texts of wordings that
    qualify are then read again and moved, one from each task.
    """
    linked = lambda t: t.startswith("@") | t.startswith("http://") | t.startswith("https://")
    wording = F.array_join(F.filter(tokenize(lowercase("tweet_text")), lambda t: (t != "") & ~linked(t)), " ")
    worded = posts.withColumn("wording", wording).filter("wording <> ''").withColumn("digest", F.unhex(F.sha2("wording", 256)))
    # Counted by account and country first: a campaign of many posts is small then.
    parts = worded.groupBy("digest", "username", "country_name").agg(
        F.count("*").alias("n"), F.min("utc_time").alias("first"), F.max("utc_time").alias("last"))
    groups = parts.groupBy("digest").agg(
        F.sum("n").alias("n_posts"), F.count_distinct("username").alias("n_users"), F.count_distinct("country_name").alias("n_countries"),
        F.min("first").alias("first_utc_time"), F.max("last").alias("last_utc_time"))
    copied = stored(groups.filter(F.col("n_users") >= min_users), "copied_wordings")
    texts = worded.select("digest", "wording").join(copied.select("digest"), "digest", "left_semi").groupBy("digest").agg(F.min("wording").alias("wording"))
    return copied.join(texts, "digest").select("wording", "n_posts", "n_users", "n_countries", "first_utc_time", "last_utc_time")


# Stored times in this range are seconds: as milliseconds they would lie in the early 1970s.
SECONDS = (100_000_000, 99_999_999_999)
LABELS = ("country_name", "country_code", "place_type", "place_name", "language", "username", "user_screen_name")


def clean_posts(posts: DataFrame) -> DataFrame:
    """One row per distinct post after repair, with the number of rows behind it.

    Labels lose outer spaces, country codes are upper and place types lower
    case, times in seconds become milliseconds, and impossible positions and
    (0, 0) become null.  A post without a country takes the one that all other
    posts of its place agree on.  Cleaning clean posts changes nothing.
    """
    time, latitude, longitude = (F.col(c) for c in ("utc_time", "latitude", "longitude"))
    located = has_position() & ~((latitude == 0) & (longitude == 0))
    repaired = posts.select(*POST_COLUMNS).withColumns({c: F.trim(c) for c in LABELS}).withColumns({
        "country_code": F.upper("country_code"), "place_type": F.lower("place_type"), "utc_time": F.when(time.between(*SECONDS), time * 1000).otherwise(time),
        "latitude": F.when(located, latitude), "longitude": F.when(located, longitude)})
    known = F.coalesce((F.col("country_name") != "") & (F.col("country_code") != ""), F.lit(False))
    country = F.struct("country_name", "country_code")
    agreed = (repaired.filter(known & (F.col("place_name") != "")).groupBy("place_name").agg(F.min(country).alias("country"), F.max(country).alias("other"))
              .filter("country = other").drop("other"))
    # Only posts without a country are joined, so busy places don't move.
    completed = repaired.filter(~known).join(agreed, "place_name", "left").withColumns(
        {c: F.coalesce(F.col(f"country.{c}"), F.col(c)) for c in ("country_name", "country_code")})
    return repaired.filter(known).unionByName(completed.select(*POST_COLUMNS)).groupBy(*POST_COLUMNS).agg(F.count("*").alias("n_rows"))
