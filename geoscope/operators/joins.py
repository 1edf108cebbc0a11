"""Joins against lookup tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def remove_stop_words(terms: DataFrame, stop_words: DataFrame, term_col: str = "term") -> DataFrame:
    """Drops tokens equal to a stop entry, exactly and case-sensitively (keeps repeats).

    Repeated stop entries change nothing in an anti join, so the list is not
    deduplicated.  Spark broadcasts the list if its size allows.
    """
    stops = stop_words.select(F.col("term").alias(term_col)).filter(F.col(term_col).isNotNull())
    return terms.join(stops, term_col, "left_anti")
