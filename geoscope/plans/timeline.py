"""Time-of-day and calendar reports.

Clock values come from integer arithmetic on epoch milliseconds, so results
never depend on the session time zone.  Late rows and times written in
seconds count where their timestamp puts them; nothing is corrected.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoscope.functions.clock import calendar_date, hour_of_day, iso_weekday, local_hour, local_millis

MS_2000_01_01 = 946_684_800_000


def local_hour_share(posts: DataFrame) -> DataFrame:
    """Posts per (country, local hour) as a share of the country's posts."""
    hist = (posts.select("country_name", local_hour().alias("local_hour"))
            .groupBy("country_name", "local_hour").agg(F.count(F.lit(1)).alias("n_posts")))
    n_country = F.sum("n_posts").over(Window.partitionBy("country_name"))
    return hist.withColumn("n_country", n_country).withColumn(
        "share", F.col("n_posts") / F.col("n_country"))


def peak_local_hour(posts: DataFrame) -> DataFrame:
    """Per country, the local hour with the most posts (smallest hour on ties)."""
    hist = (posts.select("country_name", local_hour().alias("local_hour"))
            .filter(F.col("local_hour").isNotNull())
            .groupBy("country_name", "local_hour").agg(F.count(F.lit(1)).alias("n_posts")))
    # min over (-n, hour): the largest count, then the smallest hour.
    best = hist.groupBy("country_name").agg(
        F.min(F.struct((-F.col("n_posts")).alias("neg"), F.col("local_hour").alias("h"))).alias("b"),
        F.sum("n_posts").alias("n_country"),
    )
    return best.select("country_name", F.col("b.h").alias("local_hour"), (-F.col("b.neg")).alias("n_posts"),
                       "n_country")


def weekday_hour_histogram(posts: DataFrame) -> DataFrame:
    """Posts per (country, local weekday 1=Monday..7, local hour)."""
    ms = local_millis()
    return (posts.select("country_name", iso_weekday(ms).alias("local_weekday"), hour_of_day(ms).alias("local_hour"))
            .groupBy("country_name", "local_weekday", "local_hour").agg(F.count(F.lit(1)).alias("n_posts")))


def city_local_hour_histogram(posts: DataFrame, country: str = "US", place_type: str = "city") -> DataFrame:
    """Posts per (city, local hour) for a country's cities."""
    cities = posts.filter((F.col("country_code") == country) & (F.col("place_type") == place_type))
    return (cities.select("place_name", local_hour().alias("local_hour"))
            .groupBy("place_name", "local_hour").agg(F.count(F.lit(1)).alias("n_posts")))


def city_posting_rhythm(posts: DataFrame, country: str = "US", place_type: str = "city") -> DataFrame:
    """Posts per (city, local weekday 1=Monday..7, local hour) for a country's cities."""
    ms = local_millis()
    cities = posts.filter((F.col("country_code") == country) & (F.col("place_type") == place_type))
    return (cities.select("place_name", iso_weekday(ms).alias("local_weekday"), hour_of_day(ms).alias("local_hour"))
            .groupBy("place_name", "local_weekday", "local_hour").agg(F.count(F.lit(1)).alias("n_posts")))


def daily_posts_by_country(posts: DataFrame) -> DataFrame:
    """Posts per (country, UTC calendar date)."""
    return (posts.select("country_name", calendar_date(F.col("utc_time")).alias("utc_date"))
            .groupBy("country_name", "utc_date").agg(F.count(F.lit(1)).alias("n_posts")))


def time_span_by_country(posts: DataFrame) -> DataFrame:
    """First and last stored time per country, and rows timed before 2000."""
    return posts.groupBy("country_name").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.min("utc_time").alias("first_utc_time"),
        F.max("utc_time").alias("last_utc_time"),
        F.count_if(F.col("utc_time") < MS_2000_01_01).alias("n_before_2000"),
    )
