"""Document fingerprints that tell two versions' differing paragraphs: invertible Bloom lookup sketches.

A sketch hashes each paragraph digest into one cell of each of several tables;
a cell keeps a count and the exclusive-or of its digests.  Subtracting two
sketches cancels all common paragraphs.  Cells left with one digest reveal it,
which empties further cells, until all differing digests are known.  Versions
whose sketches resist are sketched again into larger tables.

Cells are rows, summed by grouped aggregation, and only occupied cells exist,
so wide tables cost nothing and few sketches resist.  All steps group by the same
leading key, so one shuffle of the texts serves them all.
"""

from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoscope.llm.tables import stored

# Lines, sentences and table cells all count as paragraphs: many texts have one line.
BREAKS = r"[\n.!?|]+\s*"
TABLES = 3
# Cells of each table for every paragraph of the two versions, and at least; a retry takes four times as many.
CELLS_PER_ITEM = 32
MIN_CELLS = 1024
ROUNDS = 2
# Cells of each table in the sketch that is written out as a fingerprint.
TEXT_CELLS = 8
# Groups of neighbouring documents for each shuffle partition.
GROUPS_PER_PARTITION = 4
_CHECK = 0xFFFF


def _checked(x: Column) -> Column:
    """A digest whose last 16 bits are a check of the others."""
    top = x.bitwiseAND(~_CHECK)
    return top.bitwiseOR(F.xxhash64(top).bitwiseAND(_CHECK))


def paragraph_digests(text: Column) -> Column:
    """Digests of the distinct paragraphs; null reads as empty."""
    parts = F.array_distinct(F.array_remove(F.split(F.coalesce(text, F.lit("")), BREAKS), ""))
    return F.array_distinct(F.transform(parts, lambda p: _checked(F.xxhash64(p))))


def _cell(digest: Column, table: Column, total: Column, attempt: int) -> Column:
    """The cell of a digest in one table; cells of all tables are numbered through."""
    size = F.greatest(total * CELLS_PER_ITEM, F.lit(MIN_CELLS)) * 4**attempt
    return F.pmod(F.xxhash64(digest, table), size) * TABLES + table


def _summed(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Cells with equal numbers as one."""
    return cells.groupBy(*keys, "cell").agg(F.sum("n").alias("n"), F.bit_xor("x").alias("x"))


def _peeled(cells: DataFrame, keys: list[str], attempt: int) -> DataFrame:
    """One turn: digests alone in a cell are found and taken out of their other cells."""
    table = F.pmod("cell", F.lit(TABLES))
    alone = ~F.col("found") & (F.abs("n") == 1) & (_checked(F.col("x")) == F.col("x")) & (_cell(F.col("x"), table, F.col("total"), attempt) == F.col("cell"))
    # A digest alone in several cells is one row, with a bit for each of their tables.
    bit = F.call_function("shiftleft", F.lit(1), table.cast("int"))
    rows = (cells.withColumn("alone", alone)
            .withColumns({"cell": F.when(F.col("alone"), F.col("x")).otherwise(F.col("cell")), "table": F.when(F.col("alone"), bit).otherwise(0)})
            .groupBy(*keys, "total", "found", "alone", "cell").agg(F.max("n").alias("n"), F.max("x").alias("x"), F.bit_or("table").alias("tables")))
    row = lambda found, cell, n: F.struct(found.alias("found"), cell.alias("cell"), n.alias("n"), F.col("x").alias("x"))
    others = [F.when(F.col("alone") & (F.col("tables").bitwiseAND(1 << t) == 0), row(F.lit(False), _cell(F.col("x"), F.lit(t).cast("long"), F.col("total"), attempt), -F.col("n")))
              for t in range(TABLES)]
    after = F.explode(F.array(row(F.col("found") | F.col("alone"), F.col("cell"), F.col("n")), *others)).alias("c")
    return _summed(rows.select(*keys, "total", after).filter("c is not null").select(*keys, "total", "c.*"), [*keys, "total", "found"]).filter("found or n <> 0 or x <> 0")


def differing_digests(versions: DataFrame, keys: list[str], attempt: int = 0) -> DataFrame:
    """Digests of the paragraphs in one of two versions only, recovered from their subtracted sketches.

    ``versions`` has ``keys`` that name a pair of versions, and ``a`` and ``b``,
    their paragraph digests.  Returns ``keys, total, found, x, n``: one row for
    each differing digest ``x``, with ``n`` 1 if it is in ``a`` and -1 if in
    ``b``; ``total`` counts the digests of both.  Equal versions have no rows.
    A pair with rows that are not ``found`` resisted: try it again with a
    higher ``attempt``, which takes larger tables.
    """
    total = (F.size("a") + F.size("b")).cast("long")
    sides = F.inline(F.array(*(F.struct(F.lit(sign).cast("long").alias("n"), F.col(c).alias("digests")) for c, sign in (("a", 1), ("b", -1)))))
    digests = versions.select(*keys, total.alias("total"), sides).select(*keys, "total", "n", F.explode("digests").alias("x"))
    tables = F.explode(F.array(*(F.lit(t).cast("long") for t in range(TABLES)))).alias("table")
    cells = digests.select("*", tables).select(*keys, "total", _cell(F.col("x"), F.col("table"), F.col("total"), attempt).alias("cell"), "n", "x")
    difference = _summed(cells, [*keys, "total"]).filter("n <> 0 or x <> 0").withColumn("found", F.lit(False))
    return reduce(lambda c, _: _peeled(c, keys, attempt), range(ROUNDS), difference).select(*keys, "total", "found", "x", "n")


def likeness(versions: DataFrame, keys: list[str], attempt: int = 0) -> DataFrame:
    """``keys, near``: common share of all paragraphs of two versions, null if their sketches resisted.

    Versions with the same paragraphs, or with none, have no row.
    """
    apart = F.count("*")
    return differing_digests(versions, keys, attempt).groupBy(*keys, "total").agg(
        F.when(F.bool_and("found"), (F.col("total") - apart) / (F.col("total") + apart)).alias("near")).drop("total")


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, fingerprint`` of ``texts(keys, digests)``: the number of paragraphs, then every cell of a small sketch.

    Texts without paragraphs have no row; their fingerprint is ``EMPTY``.
    """
    digests = texts.select(*keys, F.explode("digests").alias("x"))
    places = digests.select("*", *(F.pmod(F.xxhash64("x", F.lit(t).cast("long")), F.lit(TEXT_CELLS)).alias(f"p{t}") for t in range(TABLES)))
    cells = [F.coalesce(F.bit_xor(F.when(F.col(f"p{t}") == k, F.col("x"))), F.lit(0)) for t in range(TABLES) for k in range(TEXT_CELLS)]
    return places.groupBy(*keys).agg(F.concat(F.count("*").cast("string"), F.lit(":"), *(F.lpad(F.hex(c), 16, "0") for c in cells)).alias("fingerprint"))


EMPTY = "0:" + "0" * 16 * TABLES * TEXT_CELLS


def with_next_text(documents: DataFrame, groups: int | None = None) -> DataFrame:
    """``part, row, doc_id, text, next_text`` in ascending ``doc_id`` (null first, equal ids by text); the first follows the last.

    Documents are cut by id into about ``groups`` parts of equal size (default:
    a few for each shuffle partition), and each part is closed by a copy of the
    next one's first document, so no task sorts all.  ``part`` and ``row``
    together number the documents.
    """
    docs = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("at", F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf"))))
    parts = groups or GROUPS_PER_PARTITION * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("at", [k / parts for k in range(1, parts)] or [0.5], 10_000).alias("c")).first()["c"] or []
    inner = sorted({c for c in cuts if c != float("-inf")}) if parts > 1 else []
    if inner:
        docs = Bucketizer(splits=[float("-inf"), *inner, float("inf")], inputCol="at", outputCol="part").transform(docs).withColumn("part", F.coalesce(F.col("part").cast("int"), F.lit(0)))
    else:
        docs = docs.withColumn("part", F.lit(0))
    # One id for each group.
    firsts = docs.groupBy("part").agg(F.min("at").alias("at")).orderBy("part").collect()
    before = {r.at: firsts[i - 1].part for i, r in enumerate(firsts)}
    if not before:
        return docs.select("part", F.lit(1).alias("row"), "doc_id", "text", F.col("text").alias("next_text"))
    heads = documents.sparkSession.createDataFrame(list(before.items()), "at double, before int")
    closing = (docs.join(F.broadcast(heads), "at").groupBy("before").agg(F.min(F.struct("doc_id", "text")).alias("d"))
               .select(F.coalesce("before", F.lit(0)).alias("part"), F.lit(None).cast(docs.schema["doc_id"].dataType).alias("doc_id"), "d.text", F.lit(1).alias("closes")))
    rows = docs.select("part", "doc_id", "text", F.lit(0).alias("closes")).union(closing)
    order = Window.partitionBy("part").orderBy("closes", "doc_id", "text")
    return (rows.withColumns({"next_text": F.lead("text").over(order), "row": F.row_number().over(order)})
            .filter("closes = 0").select("part", "row", "doc_id", "text", "next_text"))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version whose second half comes from the next document."""
    docs = with_next_text(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    n = F.length("text")
    moved = F.floor(n / 2).cast("int")
    docs = docs.withColumn("edited", F.concat(F.substring("text", F.lit(1), n - moved), F.substring("next_text", F.lit(1), moved)))
    row, item, versions = ["part", "row"], ["part", "item"], ("text", "edited", "next_text")
    digests = docs.select(*row, *(paragraph_digests(F.col(c)).alias(c) for c in versions))

    def two(*choices: dict[str, str]) -> DataFrame:
        """Two rows for each document, with even and odd ``item``, of the named digests."""
        structs = [F.struct((F.col("row") * 2 + k).alias("item"), *(F.col(c).alias(name) for name, c in names.items())) for k, names in enumerate(choices)]
        return digests.select("part", F.inline(F.array(*structs)))

    def side_by_side(table: DataFrame, value: str, names: list[str], missing) -> DataFrame:
        """The even and the odd item of each document as columns; absent items get ``missing``, unknown values stay null."""
        own = [F.col("item") % 2 == k for k in range(2)]
        return table.groupBy("part", F.floor(F.col("item") / 2).cast("int").alias("row")).agg(
            *(F.when(F.count_if(o) == 0, missing).otherwise(F.max(F.when(o, F.col(value)))).alias(n) for o, n in zip(own, names)))

    pairs = two({"a": "text", "b": "edited"}, {"a": "text", "b": "next_text"})
    near, prints = ["near_edited", "near_next"], ["fingerprint", "edited_fingerprint"]
    facts = docs.select(*row, "doc_id", n.cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"))
    written = side_by_side(fingerprints(two({"digests": "text"}, {"digests": "edited"}), item), "fingerprint", prints, EMPTY)
    alike = side_by_side(likeness(pairs, item), "near", near, 1.0).withColumn("compared", F.lit(True))
    out = stored(facts.join(written, row, "left").join(alike, row, "left")
                 .select(*row, "doc_id", "n_chars", "edited_sha256", *(F.coalesce(c, F.lit(EMPTY)).alias(c) for c in prints),
                         *(F.when(F.col("compared"), F.col(c)).otherwise(1.0).alias(c) for c in near)), "fingerprints")
    attempt = 0
    while not (stuck := out.filter("near_edited is null or near_next is null").select("part", F.explode(F.array(F.col("row") * 2, F.col("row") * 2 + 1)).alias("item"))).isEmpty():
        attempt += 1
        again = side_by_side(likeness(pairs.join(stuck, item, "left_semi"), item, attempt), "near", ["again_edited", "again_next"], 1.0)
        out = stored(out.join(again, row, "left").withColumns({c: F.coalesce(c, c.replace("near", "again")) for c in near}).drop("again_edited", "again_next"), "fingerprints")
    return out.drop(*row)
