"""Per-country counts kept up to date batch by batch.

Each batch's counts are one partition, named by the batch, and reading adds
them up.  Storing a batch again replaces its partition, so nothing counts twice.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def store_batch(posts: DataFrame, store: str, batch_id: str) -> None:
    """Stores the per-country counts of a batch of posts, in place of what the batch stored before."""
    counts = posts.groupBy("country_name").agg(F.count(F.lit(1)).alias("n_posts"))
    (counts.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(store))


def read_counts(spark: SparkSession, store: str) -> DataFrame:
    """Posts per country over all batches: ``(country_name, n_posts)``."""
    return spark.read.parquet(store).groupBy("country_name").agg(F.sum("n_posts").alias("n_posts"))
