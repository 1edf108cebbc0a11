"""Loading the Parquet tables a job reads, and the stop list and queries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoscope.functions.text import lowercase, tokenize


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_stop_words(stop_words: DataFrame, term_col: str = "term") -> DataFrame:
    """The stop list as a set of exact entries: not trimmed, lower-cased or normalised."""
    return stop_words.select(F.col(term_col).alias("term")).filter(F.col("term").isNotNull()).distinct()


def read_stop_words_text(spark: SparkSession, path: str) -> DataFrame:
    """A stop list stored as a text file with one entry per line."""
    return read_stop_words(spark.read.text(path).withColumnRenamed("value", "term"))


def query_terms(queries: DataFrame, lowercase_query: bool = False) -> DataFrame:
    """The distinct tokens of each query, merged over all of its lines.

    Rows sharing a ``query_id`` are the lines of one query.  Output
    ``(query_id, term, n_terms)`` where ``n_terms`` is the number of distinct
    tokens of the query; queries without tokens have no rows.
    """
    text = lowercase(F.col("text")) if lowercase_query else F.col("text")
    terms = queries.select("query_id", F.explode(tokenize(text)).alias("term")).distinct()
    return terms.withColumn("n_terms", F.count(F.lit(1)).over(Window.partitionBy("query_id")))
