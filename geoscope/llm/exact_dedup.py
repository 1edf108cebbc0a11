"""Exact copies of texts, found by a stream that remembers each distinct text without holding it.

Arriving documents are first logged as digests.  A second stream keeps one
entry for every digest, on disk and for good: the smallest document id, where
that document is stored, and how many had the digest so far.  Where a digest
comes up again, the stored texts are read once more and compared byte for
byte, so equal digests of different texts never join documents.  Run again
over the same folders, both streams take in only the files that are new.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoscope.llm.tables import broadcast_if_small, stored
from geoscope.sources.workdir import new_work_dir
from geoscope.streaming.sources import parquet_stream

# Entries lie on disk.  Room isn't reserved ahead: that takes 4 MB for every partition, however few its entries.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# Names a stored document.
PLACE = ["file", "row"]


def one_space(text: str) -> Column:
    """The text with each run of ASCII white space replaced by one space; null reads as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _place() -> list[Column]:
    return [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def remember_texts(spark: SparkSession, documents: str, state: str, id_col: str = "doc_id", text_col: str = "text",
                   digest: Callable[[Column], Column] = sha256) -> None:
    """Takes all new files of the Parquet table ``documents`` into the log and the entries kept under ``state``."""
    arriving = parquet_stream(spark, documents, spark.read.parquet(documents).schema)
    log = arriving.select(F.col(id_col).alias("id"), *_place(), digest(one_space(text_col)).alias("digest"))
    (log.writeStream.option("checkpointLocation", f"{state}/log_progress").trigger(availableNow=True)
     .start(f"{state}/log", format="parquet").awaitTermination())

    # A document without an id stays only if no other has its text.
    first = F.min(F.struct(F.isnull("id").alias("unnamed"), "id", "file", "row"))
    entries = spark.readStream.schema(log.schema).parquet(f"{state}/log").groupBy("digest").agg(first, F.count("*"))
    with _state_on_disk(spark):
        entries.writeStream.outputMode("update").option("checkpointLocation", f"{state}/entries").trigger(availableNow=True).start(format="noop").awaitTermination()


def _clashes(copies: DataFrame) -> DataFrame:
    """Digests that stand for more than one text.  Each task first reduces its own texts to two for each digest."""
    return copies.groupBy("digest").agg(F.min("text").alias("low"), F.max("text").alias("high")).filter("low <> high").select("digest")


def mark_copies(spark: SparkSession, documents: str, state: str, text_col: str = "text") -> DataFrame:
    """Every remembered document with the one that stays of its group.

    Returns ``id, keep_id, group_size, kept, digest``, one row for each row of
    the table.  Texts are equal if they differ in white space alone; null
    equals an empty text.  The smallest id stays, at equal ids the row stored
    first; rows without an id follow all others.
    """
    log = spark.read.parquet(f"{state}/log")
    with _state_on_disk(spark):
        entries = spark.read.format("statestore").load(f"{state}/entries").select("key.digest", F.col("value.min").alias("first"), F.col("value.count").alias("n"))
        marked = stored(log.join(entries, "digest"), "marked")
    hits = broadcast_if_small(stored(marked.filter("n > 1").select(*PLACE, "digest"), "hits"), 200)
    copies = spark.read.parquet(documents).select(*_place(), one_space(text_col).alias("text")).join(hits, PLACE)
    clashes = stored(_clashes(copies), "clashes")
    if not clashes.isEmpty():
        alike = log.join(copies.join(clashes, "digest", "left_semi").drop("digest"), PLACE)
        first = F.min(F.struct(F.isnull("id").alias("unnamed"), "id", "file", "row")).alias("first")
        groups = alike.groupBy("digest", "text").agg(first, F.count("*").alias("n"))
        marked = marked.join(clashes, "digest", "left_anti").unionByName(alike.join(groups, ["digest", "text"]).drop("text"))
    kept = (F.col("file") == F.col("first.file")) & (F.col("row") == F.col("first.row"))
    return marked.select("id", F.col("first.id").alias("keep_id"), F.col("n").alias("group_size"), kept.alias("kept"), "digest")


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The document that stays for every document, and how many have the same text."""
    documents, state = f"{sf_dir.rstrip('/')}/documents.parquet", new_work_dir(spark, "known_texts")
    remember_texts(spark, documents, state)
    return mark_copies(spark, documents, state).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
