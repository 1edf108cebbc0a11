"""Structured Streaming forms of the reports, ingest and classifier.

Every job keeps its progress in a checkpoint folder, so a stopped job
restarts where it left off.  Exactly-once results come from one of two
sinks:

* a Parquet file sink (append mode), whose commit log makes every file
  land once;
* ``foreachBatch`` writing a partition keyed by the micro-batch id with
  dynamic partition overwrite (a folder per batch for a whole, complete-mode
  result), so a replayed batch rewrites its own output instead of adding
  to it.

Running counts use Spark's state store.  Country, city and hour counts use
complete output mode (the full aggregate, small for these keys, is
rewritten every trigger); the word ranking uses update mode and keeps only
its top k outside the state store.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoscope.functions.clock import local_hour
from geoscope.functions.text import token_count, utf16_length
from geoscope.operators.ranking import global_position, top_k
from geoscope.operators.terms import report_terms
from geoscope.plans import classifier
from geoscope.plans.reports import truncated_mean, us_cities
from geoscope.schema import POST_COLUMNS
from geoscope.sources.feed import ingest_layout


def _complete_to_table(agg: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Runs a streaming aggregation in complete mode; each trigger adds its table as ``<out>/epoch=<batch id>``.

    The folder appears once it is complete, so :func:`read_running` always finds the latest whole table.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("epoch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(out))

    writer = agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _start(writer, available_now)


def read_running(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """The latest table of a running report; empty before the first."""
    latest = _latest_epoch(spark, out)
    return spark.createDataFrame([], schema) if latest is None else latest


def _start(writer, available_now: bool):
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _partitioned_by_batch(frame: DataFrame, batch_id: int, out: str, partition_cols=()) -> None:
    (frame.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols, "batch_id").parquet(out))


# ---- running counts -------------------------------------------------------------------------

def posts_by_country(posts: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Running posts per country."""
    agg = posts.groupBy("country_name").agg(F.count(F.lit(1)).alias("n_posts"))
    return _complete_to_table(agg, out, checkpoint, available_now=available_now)


def read_posts_by_country(spark: SparkSession, out: str) -> DataFrame:
    return global_position(read_running(spark, out, "country_name string, n_posts long"), "n_posts", "country_name")


def local_hour_histogram(posts: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Running posts per (country, local hour).  Hours of day are not event-time windows: no watermark."""
    agg = (posts.select("country_name", local_hour().alias("local_hour"))
           .groupBy("country_name", "local_hour").agg(F.count(F.lit(1)).alias("n_posts")))
    return _complete_to_table(agg, out, checkpoint, available_now=available_now)


def read_local_hour_histogram(spark: SparkSession, out: str) -> DataFrame:
    return read_running(spark, out, "country_name string, local_hour long, n_posts long")


def city_ranking(posts: DataFrame, out: str, checkpoint: str, country: str = "US", place_type: str = "city",
                 available_now: bool = True):
    """Running posts per city of a country."""
    agg = us_cities(posts, country, place_type).groupBy("place_name").agg(F.count(F.lit(1)).alias("n_posts"))
    return _complete_to_table(agg, out, checkpoint, available_now=available_now)


def read_city_ranking(spark: SparkSession, out: str) -> DataFrame:
    return global_position(read_running(spark, out, "place_name string, n_posts long"), "n_posts", "place_name")


def top_terms(posts: DataFrame, stop_words: DataFrame, out: str, checkpoint: str, country: str = "US",
              k: int = 10, min_len: int = 2, available_now: bool = True):
    """Running k commonest lower-cased words of a country's posts (the stop list is a static table).

    All term counts live in the state store, but each trigger emits only the
    terms whose counts changed (update mode).  Counts never decrease, so the
    new top k lies within the previous top k plus the changed terms: each
    batch ranks just those and writes them to ``<out>/epoch=<batch id>``.
    The rows carry running totals, so a replayed batch writes the same table.
    """
    terms = report_terms(posts.filter(F.col("country_code") == country), stop_words, lower=True, min_len=min_len)
    agg = terms.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    spark = posts.sparkSession

    def write(changed: DataFrame, batch_id: int) -> None:
        candidates = changed.select("term", "n")
        previous = _latest_epoch(spark, out, before=batch_id)
        if previous is not None:
            candidates = candidates.unionByName(previous.select("term", "n")).groupBy("term").agg(
                F.max("n").alias("n"))
        best = top_k(candidates, "n", "term", k)
        (best.withColumn("epoch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(out))

    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _start(writer, available_now)


def _latest_epoch(spark: SparkSession, out: str, before: int | None = None) -> DataFrame | None:
    """The table written by the latest epoch (below ``before`` when given), or None."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(out)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    epochs = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("epoch="):
            epoch = int(name.split("=", 1)[1])
            if before is None or epoch < before:
                epochs.append(epoch)
    if not epochs:
        return None
    return spark.read.parquet(f"{out}/epoch={max(epochs)}")


def read_top_terms(spark: SparkSession, out: str) -> DataFrame:
    """The latest running top-k word table."""
    latest = _latest_epoch(spark, out)
    if latest is None:
        return spark.createDataFrame([], "term string, n long, position long")
    return latest.select("term", "n", "position")


# ---- corpus profile with exact distinct counts ----------------------------------------------

def corpus_profile(posts: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Running corpus profile.  Returns the two streaming queries it starts.

    Additive statistics (rows, sums, extremes) are one complete-mode
    aggregate written to ``<out>/stats``.  Exact distinct counts cannot be
    kept by a streaming aggregate, so each first-seen (kind, value) pair is
    found by a stateful ``dropDuplicates`` and appended to ``<out>/distinct``
    through the exactly-once file sink; counting that table gives the exact
    numbers however many batches arrive.
    """
    sized = posts.select("username", "country_name", "place_name", "language", "latitude", "longitude",
                         utf16_length("tweet_text").alias("_chars"), token_count("tweet_text").alias("_words"))
    stats = sized.agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.min("latitude").alias("min_lat"), F.min("longitude").alias("min_lon"),
        F.max("latitude").alias("max_lat"), F.max("longitude").alias("max_lon"),
        F.sum("_chars").alias("sum_chars"), F.sum("_words").alias("sum_words"),
    )
    q1 = _complete_to_table(stats, f"{out}/stats", f"{checkpoint}/stats", available_now=available_now)
    kinds = [("users", "username"), ("countries", "country_name"), ("places", "place_name"),
             ("languages", "language")]
    tagged = posts.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("kind"), F.col(c).alias("value")) for k, c in kinds])).alias("t")).select("t.*")
    firsts = tagged.filter(F.col("value").isNotNull()).dropDuplicates(["kind", "value"])
    writer = (firsts.writeStream.outputMode("append").format("parquet").option("path", f"{out}/distinct")
              .option("checkpointLocation", f"{checkpoint}/distinct"))
    q2 = _start(writer, available_now)
    return [q1, q2]


def read_corpus_profile(spark: SparkSession, out: str) -> DataFrame:
    distinct = spark.read.parquet(f"{out}/distinct").groupBy().agg(*[
        F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in ("users", "countries", "places", "languages")])
    stats = read_running(spark, f"{out}/stats", "n_posts long, min_lat double, min_lon double, max_lat double, max_lon double, sum_chars long, sum_words long")
    n = F.col("n_posts")
    return stats.crossJoin(distinct).select(
        "n_posts", "n_users", "n_countries", "n_places", "n_languages",
        "min_lat", "min_lon", "max_lat", "max_lon",
        truncated_mean(F.coalesce(F.col("sum_chars"), F.lit(0)), n).alias("avg_chars"),
        truncated_mean(F.coalesce(F.col("sum_words"), F.lit(0)), n).alias("avg_words"),
    )


# ---- deduplication, event-time windows ------------------------------------------------------

def row_digest(cols) -> Column:
    """SHA-256 of a row's values, written unambiguously as JSON (nulls included).

    Equal rows give equal digests; ``-0.0`` is written as ``0.0`` so doubles
    compare as Spark's grouping compares them.
    """
    return F.unhex(F.sha2(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}), 256))


def dedup_posts(posts: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Appends each post the first time it is seen; later exact copies are dropped.

    Copies can arrive arbitrarily far apart, so the seen-set has no
    watermark.  It holds a 32-byte digest per distinct post, not the post
    itself; use the RocksDB state store provider for large streams.
    """
    typed = dict(posts.dtypes)
    normalised = [F.when(F.col(c) == 0.0, F.lit(0.0)).otherwise(F.col(c)).alias(c) if typed[c] == "double"
                  else F.col(c) for c in POST_COLUMNS]
    firsts = (posts.withColumn("_digest", row_digest(normalised)).dropDuplicates(["_digest"])
              .select(*POST_COLUMNS))
    writer = (firsts.writeStream.outputMode("append").format("parquet").option("path", out)
              .option("checkpointLocation", checkpoint))
    return _start(writer, available_now)


def hourly_post_counts(posts: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Counts posts per country in one-hour event-time windows, a part for each micro-batch.

    No post is dropped, however late: it adds to its window's part of the
    batch it arrives in.  A replayed batch replaces its own part.  Read the
    sums with :func:`read_hourly_post_counts`.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        timed = batch.select("country_name", F.timestamp_millis("utc_time").alias("event_time"))
        parts = (timed.groupBy(F.window("event_time", "1 hour").alias("w"), "country_name")
                 .agg(F.count(F.lit(1)).alias("n_posts"), F.max("event_time").alias("newest"))
                 .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "country_name", "n_posts", "newest"))
        _partitioned_by_batch(parts, batch_id, out)

    return _start(posts.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write), available_now)


def read_hourly_post_counts(spark: SparkSession, out: str, delay: str = "6 hours") -> DataFrame:
    """Posts per window and country; ``closed`` once the newest event is ``delay`` past the window's end."""
    parts = spark.read.schema("window_start timestamp, window_end timestamp, country_name string, n_posts long, newest timestamp").parquet(out)
    counts = parts.groupBy("window_start", "window_end", "country_name").agg(F.sum("n_posts").alias("n_posts"))
    newest = parts.agg(F.max("newest").alias("newest"))
    closed = F.col("window_end") <= F.col("newest") - F.expr(f"interval {delay}")
    return counts.crossJoin(newest).select("window_start", "window_end", "country_name", "n_posts", closed.alias("closed"))


# ---- ingest and classification ---------------------------------------------------------------

def ingest_post_lines(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Types raw feed lines as they arrive; good rows and quarantined lines land in ``out``.

    Each micro-batch is written once, in one pass, to
    ``<out>/status=good|bad/batch_id=<n>/``; a replayed batch overwrites its
    own partitions, so a restart neither loses nor duplicates a line.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        _partitioned_by_batch(ingest_layout(batch), batch_id, out, ["status"])

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _start(writer, available_now)


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).filter(F.col("status") == "good").select(*POST_COLUMNS)


def read_quarantined(spark: SparkSession, out: str) -> DataFrame:
    return (spark.read.parquet(out).filter(F.col("status") == "bad")
            .select("value", "n_fields", "reason", "field"))


def classify_queries(queries: DataFrame, model_path: str, out: str, checkpoint: str,
                     lowercase_query: bool = False, available_now: bool = True):
    """Answers queries as they arrive against a model stored once with ``classifier.save_model``.

    All lines of a query must arrive in one micro-batch.  Answers of a batch
    go to ``<out>/batch_id=<n>/``, so a replayed batch is not answered twice.
    """
    spark = queries.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        model = classifier.load_model(spark, model_path)
        _partitioned_by_batch(classifier.predict(model, batch, lowercase_query), batch_id, out)

    writer = queries.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _start(writer, available_now)


def read_answers(spark: SparkSession, out: str, class_col: str = "place_name") -> DataFrame:
    """All answers so far; none if no query has had one."""
    return spark.read.schema(f"query_id long, `{class_col}` string, log_score double, score double, batch_id int").parquet(out).drop("batch_id")
