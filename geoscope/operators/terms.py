"""The term pipeline shared by every word report.

Posts become one row per token occurrence (optionally lower-cased first),
short tokens and stop entries are removed, and occurrences are counted per
key.  Counting is a hash aggregation with a map-side partial step, so a hot
term or a hot city is pre-aggregated before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoscope.functions.text import lowercase, tokenize, utf16_length_at_least
from geoscope.operators.joins import remove_stop_words


def explode_terms(posts: DataFrame, keys=(), text_col: str = "tweet_text", lower: bool = False,
                  with_index: bool = False) -> DataFrame:
    """One row per token occurrence: ``(*keys, term)``, or with ``token_index``."""
    narrow = posts.select(*keys, text_col)
    text = lowercase(F.col(text_col)) if lower else F.col(text_col)
    if with_index:
        return narrow.select(*keys, F.posexplode(tokenize(text)).alias("token_index", "term"))
    return narrow.select(*keys, F.explode(tokenize(text)).alias("term"))


def filter_short_terms(terms: DataFrame, min_len: int = 2) -> DataFrame:
    """Keeps tokens of at least ``min_len`` UTF-16 units (a lone emoji counts 2)."""
    return terms.filter(utf16_length_at_least(F.col("term"), min_len)) if min_len > 0 else terms


def filter_terms(terms: DataFrame, stop_words: DataFrame | None, min_len: int = 2) -> DataFrame:
    """Keeps tokens of at least ``min_len`` UTF-16 units that are not stop entries."""
    kept = filter_short_terms(terms, min_len)
    return remove_stop_words(kept, stop_words) if stop_words is not None else kept


def report_terms(posts: DataFrame, stop_words: DataFrame | None, keys=(), lower: bool = True,
                 min_len: int = 2, text_col: str = "tweet_text") -> DataFrame:
    """Filtered token occurrences of the given posts, ``(*keys, term)``."""
    return filter_terms(explode_terms(posts, keys, text_col, lower), stop_words, min_len)


def term_counts(terms: DataFrame, keys=(), count_col: str = "n") -> DataFrame:
    """Occurrences per ``(*keys, term)``."""
    return terms.groupBy(*keys, "term").agg(F.count(F.lit(1)).alias(count_col))


def document_terms(posts: DataFrame, keys=(), text_col: str = "tweet_text", lower: bool = True) -> DataFrame:
    """One row per distinct token of each post: ``(*keys, term)``."""
    narrow = posts.select(*keys, text_col)
    text = lowercase(F.col(text_col)) if lower else F.col(text_col)
    return narrow.select(*keys, F.explode(F.array_distinct(tokenize(text))).alias("term"))


def explode_place_terms(posts: DataFrame, class_col: str = "place_name") -> DataFrame:
    """One row per distinct lower-cased token of each post, keyed by its class: ``(class, term)``."""
    return document_terms(posts, keys=[class_col], lower=True)
