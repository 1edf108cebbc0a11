"""Streaming sources over folders of Parquet files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from geoscope.schema import POST_SCHEMA, QUERY_SCHEMA
from geoscope.sources.workdir import checkpoint_root, new_work_dir

LINES_SCHEMA = T.StructType([T.StructField("value", T.StringType(), True)])


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def parquet_stream(spark: SparkSession, path: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over ``path``: a folder that receives Parquet files, or one Parquet file.

    A single file is read as its folder restricted to that file name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    p, fs = _hadoop_path(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def posts_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed posts arriving as Parquet files."""
    return parquet_stream(spark, path, POST_SCHEMA, max_files_per_trigger)


def lines_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw feed lines (one ``value`` column) arriving as Parquet files."""
    return parquet_stream(spark, path, LINES_SCHEMA, max_files_per_trigger)


def queries_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Classifier query lines ``(query_id, text)`` arriving as Parquet files."""
    return parquet_stream(spark, path, QUERY_SCHEMA, max_files_per_trigger)


__all__ = ["checkpoint_root", "lines_stream", "new_work_dir", "parquet_stream", "posts_stream", "queries_stream"]
