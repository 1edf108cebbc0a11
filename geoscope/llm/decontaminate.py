"""Benchmark decontamination: finds passages of test items inside training documents.

A window is a run of ten words of an item.  Hashing the window at every word of
a corpus is needless: ten equal words hold, at one of every six positions, a
whole five-word anchor.  So only every sixth anchor of a document is hashed and
looked up in a broadcast table of item anchors; each hit is then verified word
by word against the windows that hold the anchor.  Anchors too many to
broadcast are joined by hash, and the finds go back to their texts.  Everything
runs as built-in expressions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoscope.llm.tables import broadcast_if_small, stored

WINDOW_WORDS = 10
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Runs of characters that belong to no word: ASCII except letters and digits.
NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Bytes of one anchor row in memory: the window's text, its items and the hash.
_ANCHOR_BYTES = 256
# Most bytes of anchors that every task holds: about 1,500 items of 40 words.
MAX_ANCHOR_BYTES = 64 << 20


def text_words(text: Column) -> Column:
    """The words of a text in their own case; null reads as empty."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), NO_WORD), "")


def _run(words: Column, start: Column, length: Column) -> Column:
    """``length`` words from ``start`` (first is 0), joined by spaces."""
    return F.array_join(F.slice(words, start + 1, length), " ")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, CAPITALS, CAPITALS.lower())


def _anchor_hash(words: Column, start: Column, length: Column) -> Column:
    """Equal for runs that are equal but for ASCII case (other letters may fall together too; hits are verified)."""
    return F.xxhash64(F.lower(_run(words, start, length)))


def item_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``window, n, items``: distinct windows as text, their length in words, and the items that hold them.

    An item of fewer than ``size`` words is one window; one without words has none.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), text_words(F.col("text")).alias("w")).filter("size(w) > 0")
    n = F.least(F.size("w"), F.lit(size))
    starts = items.select("item", "w", n.alias("n"), F.explode(F.sequence(F.lit(0), F.size("w") - n)).alias("start"))
    return (starts.select("item", "n", _ascii_lower(_run(F.col("w"), F.col("start"), F.col("n"))).alias("window"))
            .groupBy("window", "n").agg(F.sort_array(F.collect_set("item")).alias("items")))


def _shuffled_finds(docs: DataFrame, probes: DataFrame, anchors: DataFrame) -> DataFrame:
    """What a left join of ``probes`` with ``anchors`` finds, without moving a text's words with each of its probes.

    Only positions and hashes meet the anchors.  The finds of a text are then
    gathered and joined to it once.
    """
    finds = (probes.select("id", "text_key", "at", "len", "hash").filter("hash is not null").join(anchors, ["hash", "len"])
             .groupBy("id", "text_key").agg(F.collect_set(F.struct("at", "len", "offset", "window", "items")).alias("finds"))
             .withColumnsRenamed({"id": "found_id", "text_key": "found_key"}))
    itself = docs.select("*", F.lit(-1).alias("at"), F.lit(0).alias("len"), *(F.lit(None).cast(anchors.schema[c].dataType).alias(c) for c in ("offset", "window", "items")))
    found = docs.join(finds, F.col("id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key")))
    return itself.unionByName(found.select("id", "text_key", "w", F.inline("finds")))


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   size: int = WINDOW_WORDS) -> DataFrame:
    """Per document its words, the words inside any benchmark window, and the items found.

    Returns ``id_col, text_key, n_words, hit_words (sorted positions), items
    (sorted ids)``, one row for each input row; ``text_key`` hashes the text,
    to tell rows apart that repeat an id.  A null or empty text has no words
    and no hits; an empty benchmark hits nothing.
    """
    windows = item_windows(benchmark, size).withColumn("anchor", F.ceil(F.col("n") / 2).cast("int"))
    words = F.split("window", " ")
    anchors = stored(
        windows.withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("n") - F.col("anchor"))))
        .select(_anchor_hash(words, F.col("offset"), F.col("anchor")).alias("hash"), "offset", "n", "window", "items"), "anchors")
    lengths = sorted(r.n for r in anchors.select("n").distinct().collect())  # at most ``size`` numbers

    w = F.col("w")

    def probes_of(n: int) -> Column:
        anchor = -(-n // 2)
        starts = F.when(F.size(w) >= n, F.sequence(F.lit(0), F.size(w) - anchor, F.lit(n - anchor + 1)))
        return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda at: F.struct(
            at.alias("at"), F.lit(n).alias("len"), _anchor_hash(w, at, F.lit(anchor)).alias("hash")))

    # The first entry stands for the document itself and keeps it when nothing is found.
    itself = F.array(F.struct(F.lit(-1).alias("at"), F.lit(0).alias("len"), F.lit(None).cast("long").alias("hash")))
    docs = documents.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), text_words(F.col(text_col)).alias("w"))
    probes = docs.select("id", "text_key", "w", F.explode(F.concat(itself, *map(probes_of, lengths))).alias("p")).select("id", "text_key", "w", "p.*")
    n_anchors, anchors = anchors.count(), anchors.withColumnRenamed("n", "len")
    if n_anchors * _ANCHOR_BYTES <= MAX_ANCHOR_BYTES:
        found = probes.join(F.broadcast(anchors), ["hash", "len"], "left")
    else:
        found = _shuffled_finds(docs, probes, anchors)
    start = F.col("at") - F.col("offset")
    same = (start >= 0) & (_ascii_lower(_run(w, F.greatest(start, F.lit(0)), F.col("len"))) == F.col("window"))
    hit = F.when(same, F.sequence(start, start + F.col("len") - 1))
    rows = (found.select("id", "text_key", F.when(F.col("at") < 0, F.size(w)).alias("n_words"), hit.alias("hit"), F.when(same, F.col("items")).alias("items"))
            .filter("n_words is not null or hit is not null"))
    merged = rows.groupBy("id", "text_key").agg(
        F.count("n_words").alias("copies"), F.max("n_words").cast("long").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("hit")))).alias("hit_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return (merged.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
            .select(F.col("id").alias(id_col), "text_key", "n_words", "hit_words", "items"))


def remove_spans(text: Column, hit_words: Column) -> Column:
    """``text`` without the words at these positions; each goes with the separators before it."""
    parts = F.regexp_extract_all(text, F.lit(rf"(?:{NO_WORD})?(?:[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+|$)"), F.lit(0))
    return F.array_join(F.filter(parts, lambda x, i: ~F.array_contains(hit_words, i)), "")


def clean_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark passage, unchanged."""
    hits = benchmark_hits(documents, benchmark).filter(F.size("items") > 0).select("doc_id", "text_key").distinct()
    bad = broadcast_if_small(stored(hits, "contaminated"), 32)
    same = documents["doc_id"].eqNullSafe(bad["doc_id"]) & (F.xxhash64(documents["text"]) == bad["text_key"])
    return documents.join(bad, same, "left_anti")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with how many of its words lie in benchmark passages, and a digest of the items found."""
    hits = benchmark_hits(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    n_hit = F.size("hit_words").cast("long")
    return hits.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
