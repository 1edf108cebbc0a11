"""Small named operators over typed posts, used by the reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_country(posts: DataFrame, code: str = "US") -> DataFrame:
    """Rows whose country code equals ``code`` exactly (case and spaces matter)."""
    return posts.filter(F.col("country_code") == code)


def filter_country_place_type(posts: DataFrame, code: str = "US", kind: str = "city") -> DataFrame:
    """Rows whose country code and place type equal the given values exactly."""
    return posts.filter((F.col("country_code") == code) & (F.col("place_type") == kind))


def count_by_key(df: DataFrame, key: str, count_col: str = "n") -> DataFrame:
    """Rows per value of one key (null is a key of its own)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))


def count_by_keys(df: DataFrame, keys, count_col: str = "n") -> DataFrame:
    """Rows per combination of several keys."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))


def having_count(groups: DataFrame, count_col: str, more_than: int) -> DataFrame:
    """Groups whose count is strictly above ``more_than``."""
    return groups.filter(F.col(count_col) > more_than)


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """The distinct values of one column."""
    return df.select(col).distinct()


def keep_places(posts: DataFrame, places: DataFrame) -> DataFrame:
    """Posts of the listed places."""
    return posts.join(places.select("place_name"), "place_name", "left_semi")


def ratio(a, b) -> Column:
    """Floating-point division."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return a.cast("double") / b.cast("double")
