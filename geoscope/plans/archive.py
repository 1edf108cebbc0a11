"""The post archive: every post once, in one folder for each UTC date.

A merge reads only the dates that the arriving posts bear, and adds files only
to those for which one of them is new.  So a late post costs its own day, and
merging a feed again, whole or in portions, changes nothing.  One merge runs
at a time; stopped half-way, it is simply run again.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoscope.functions.clock import calendar_date
from geoscope.schema import POST_COLUMNS, POST_SCHEMA
from geoscope.sources.workdir import path_exists, stored

ARCHIVE_SCHEMA = T.StructType([*POST_SCHEMA.fields, T.StructField("utc_date", T.DateType(), True)])

# About as many posts of one date go to one file.
POSTS_PER_FILE = 1_000_000


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The archived posts with their ``utc_date``; a filter on it reads only those dates."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(archive)


def _of_dates(rows: DataFrame) -> Column:
    """Whether a row bears one of the dates of ``rows``.  The list has one entry for each folder, which a scan lists anyway."""
    dates = [r.utc_date for r in rows.select("utc_date").distinct().collect()]
    listed = F.col("utc_date").isin([d for d in dates if d is not None])
    return listed | F.col("utc_date").isNull() if None in dates else listed


def _digest() -> Column:
    """SHA-256 of a whole post; nulls have a mark of their own, and negative zero counts as zero."""
    value = lambda f: F.col(f.name) + F.lit(0.0) if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
    return F.unhex(F.sha2(F.to_json(F.struct(*(value(f).alias(f.name) for f in POST_SCHEMA.fields))), 256))


def merge_posts(spark: SparkSession, archive: str, posts: DataFrame) -> None:
    """Adds the posts that the archive doesn't hold yet; creates the archive if there is none.

    Posts are the same if all their columns are equal, two nulls included.
    Archived posts are compared by their digests and stay where they are.
    """
    arriving = posts.select(*POST_COLUMNS, calendar_date(F.col("utc_time")).alias("utc_date"))
    if path_exists(spark, archive):
        arriving = stored(arriving, "arriving_posts")
        held = read_archive(spark, archive).filter(_of_dates(arriving)).select(_digest().alias("digest"))
        arriving = stored(arriving.withColumn("digest", _digest()).join(held, "digest", "left_anti").drop("digest"), "new_posts")
    # One row for each date.  Equal posts meet in one part of their date, so one shuffle serves to compare and to write them.
    parts = arriving.groupBy(F.col("utc_date").alias("date")).agg(F.ceil(F.count("*") / POSTS_PER_FILE).alias("n_parts"))
    dealt = arriving.join(F.broadcast(parts), F.col("utc_date").eqNullSafe(F.col("date"))).select(
        *arriving.columns, F.pmod(F.xxhash64("utc_time", "username"), "n_parts").alias("part"))
    (dealt.repartition("utc_date", "part").distinct().drop("part")
     .write.mode("append").partitionBy("utc_date").parquet(archive))
