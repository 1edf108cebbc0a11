"""Exact set-similarity join of documents on their word shingles, and the groups it links.

Small sets are indexed whole; of a large set only the part that must meet any
similar partner is scanned (``whole_sets_to`` is the border: up to it a whole
index costs less than the weaker filter of a cut one).  Very small sets are
paired through subsets of three shingles instead of single ones, because a
single shingle of a stock phrase would bring all its documents together.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoscope.llm.tables import broadcast_if_small, components, stored
from geoscope.llm.words import NOT_SPACE, mix, row_shingles, text_slices, word_hashes, word_spans

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
WHOLE_SETS_TO = 256
SUBSETS_TO = 8
SUBSET_SIZE = 3


def _at_least(n: int, percent: int) -> int:
    """The fewest shingles that a set of ``n`` shares with any similar set."""
    return -(-percent * n // 100)


def _indexed(n: int, percent: int, whole_to: int) -> tuple[int, int]:
    """How many of the smallest shingles of a set of ``n`` are indexed, and how many of them any partner's index has too.

    Leaving out x of the largest shingles loses at most x common ones, so the
    guarantee is the weakest over all sizes that a partner can have.
    """
    def common(m: int) -> int:
        return _at_least(m, percent) if m <= whole_to else max(1, m // 4)

    least, most = _at_least(n, percent), 100 * n // percent
    partners = [least, n, *([whole_to + 1] if least <= whole_to < most else [])]
    return n - _at_least(n, percent) + common(n), min(common(m) for m in partners)


def _pass(what: str, size: int, percent: int, whole_to: int):
    """A function over Arrow batches of (id, text) for one of the three views of the shingle sets."""
    def distinct(s: np.ndarray) -> np.ndarray:
        s = np.sort(s.view(np.int64))
        return s[np.concatenate([[True], s[1:] != s[:-1]])] if len(s) else s

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                starts, ends, rows = word_spans(data, offsets, NOT_SPACE)
                sets = [distinct(s) for s in row_shingles(word_hashes(data, starts, ends), rows, size)]
                sums = mix(np.array([s.sum() for s in sets], np.int64).view(np.uint64)).view(np.int64).tolist()
                keys = [k if len(s) else None for k, s in zip(sums, sets)]
                if what == "documents":
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(first, end - first), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.int64())],
                        ["id", "n", "set_id"])
                    continue
                new = []
                for i, k in enumerate(keys):  # copies met in one task are sent once
                    if k is not None and k not in seen:
                        seen.add(k)
                        new.append(i)
                needs = [0] * len(new)
                parts = [sets[i] for i in new]
                if what == "index":
                    for j, s in enumerate(parts):
                        take, needs[j] = _indexed(len(s), percent, whole_to)
                        parts[j] = s[:take]
                if parts:
                    cuts = np.concatenate([[0], np.cumsum([len(s) for s in parts])]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([keys[i] for i in new], pa.int64()), pa.array([len(sets[i]) for i in new], pa.int64()),
                         pa.array(needs, pa.int64()), pa.ListArray.from_arrays(pa.array(cuts), pa.array(np.concatenate(parts)))],
                        ["set_id", "n", "need", "shingles"])
    return run


_SETS = "set_id long, n long, need long, shingles array<long>"


def _candidate_sets(texts: DataFrame, size: int, percent: int, whole_to: int) -> DataFrame:
    """``set_id`` of the sets of which enough indexed shingles also occur in other sets; only these can link."""
    rows = (texts.mapInArrow(_pass("index", size, percent, whole_to), _SETS)
            .select("set_id", "need", F.explode("shingles").alias("key")))
    of_key = Window.partitionBy("key")
    shared = (rows.withColumns({"low": F.min("set_id").over(of_key), "high": F.max("set_id").over(of_key)}).filter("low <> high"))
    return shared.groupBy("set_id", "need").count().filter("count >= need").select("set_id").distinct()


def _subset_keys(sets: DataFrame) -> DataFrame:
    """Every three-shingle subset of the very small sets, as a key of its own."""
    subsets = list(combinations(range(SUBSETS_TO), SUBSET_SIZE))
    keys = F.array_compact(F.array(*(F.when(F.col("n") > c[-1], F.xxhash64(*(F.get("shingles", F.lit(i)) for i in c))) for c in subsets)))
    return sets.filter(F.col("n").between(SUBSET_SIZE, SUBSETS_TO)).select("set_id", "n", F.explode(keys).alias("key"))


def _postings(sets: DataFrame, percent: int) -> DataFrame:
    """``key, set_id, n, room, centre``: the fewest index entries under which any two similar sets still meet.

    ``room`` is how many shared shingles the set has from this one on, in the
    order of the index; ``centre`` how common its shingles are.  Shingles of one set only cannot link anything.  Of the others each set
    keeps its rarest, so that stock phrases and shared passages bring
    documents together only if little else is in them.
    """
    # Two very small sets meet in a subset; single shingles are for sets with a larger partner.
    rows = sets.filter(F.col("n") * 100 > SUBSETS_TO * percent).select("set_id", "n", F.explode("shingles").alias("key"))
    df = F.count("*").over(Window.partitionBy("key"))
    of_set = Window.partitionBy("set_id")
    return (rows.withColumn("df", df).filter("df > 1")
            .withColumns({"room": F.count("*").over(of_set) - F.row_number().over(of_set.orderBy("df", "key")) + 1,
                          "centre": F.sum("df").over(of_set) / F.col("n")})
            .filter(F.col("room") * 100 >= F.col("n") * percent).select("key", "set_id", "n", "room", "centre")
            .union(_subset_keys(sets).select("key", "set_id", "n", F.col("n").alias("room"), F.lit(0.0).alias("centre"))))


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs(a, b)`` whose whole shingle sets are similar enough."""
    a = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("sa"))
    b = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("sb"))
    both = pairs.join(a, "a").join(b, "b").withColumn("common", F.size(F.array_intersect("sa", "sb")))
    return both.filter(100 * F.col("common") >= percent * (F.size("sa") + F.size("sb") - F.col("common"))).select("a", "b")


def _link(postings: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All components of similar sets: ``vertex, root``.

    Copies and edited copies gather around a text that shares most with the
    others.  So every entry is first compared with its key's most central
    set, one comparison for each member of a group.  Only sets that this
    leaves in different components are then compared with each other.
    """
    def similar(entries: DataFrame, others: DataFrame, apart: str) -> DataFrame:
        others = others.select("key", *(F.col(c).alias(f"{c}_b") for c in others.columns if c != "key"))
        # At their first common key, two sets have no more in common than either has entries left.
        possible = F.least("room", "room_b") * (100 + percent) >= percent * (F.col("n") + F.col("n_b"))
        pairs = entries.join(others, "key").filter(apart).filter(possible)
        pairs = pairs.select(F.least("set_id", "set_id_b").alias("a"), F.greatest("set_id", "set_id_b").alias("b")).distinct()
        return stored(_similar(pairs, sets, percent), "links")

    alone = postings.withColumn("root", F.col("set_id"))
    centres = alone.groupBy("key").agg(F.max(F.struct("centre", "set_id", "n", "room", "root")).alias("c")).select("key", "c.*")
    links = similar(alone, centres, "set_id <> set_id_b")
    roots = components(postings.sparkSession, links)
    placed = postings.join(roots.withColumnRenamed("vertex", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    open_keys = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low <> high").select("key")
    left = stored(placed.join(open_keys, "key", "left_semi"), "open_postings")
    more = similar(left, left, "root <> root_b and set_id < set_id_b")
    return roots if more.isEmpty() else components(postings.sparkSession, links.union(more))


def link_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE_WORDS,
                   percent: int = SIMILARITY_PERCENT, whole_sets_to: int = WHOLE_SETS_TO) -> DataFrame:
    """Every document with its number of distinct shingles and the smallest id reachable by links.

    Two documents link if 100 * common >= ``percent`` * all of their distinct
    shingles.  Documents with equal sets are one vertex.  Large groups
    of copies are linked through a central member, not through all their pairs.

    Returns ``id_col, n_shingles, component_id``, one row for each input row.
    A null, empty or blank text has no shingles and links with nothing.  A
    null id never names a component unless its whole component has none.
    Set identities are 64-bit hashes.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    of_documents = f"id {texts.schema['id'].dataType.simpleString()}, n long, set_id long"
    members = stored(texts.mapInArrow(_pass("documents", size, percent, whole_sets_to), of_documents), "members")

    wanted = broadcast_if_small(stored(_candidate_sets(texts, size, percent, whole_sets_to), "candidates"), 8)
    sets = stored(texts.mapInArrow(_pass("sets", size, percent, whole_sets_to), _SETS)
                  .join(wanted, "set_id", "left_semi").select("set_id", "n", "shingles").dropDuplicates(["set_id"]), "sets")
    postings = stored(_postings(sets, percent), "postings")
    roots = _link(postings, sets, percent)

    joined = stored(members.join(roots.withColumnRenamed("vertex", "set_id"), "set_id", "left")
                    .select("id", "n", F.coalesce("root", "set_id").alias("root")), "placed_members")
    smallest = joined.filter("root is not null").groupBy("root").agg(F.min("id").alias("component_id"), F.count("*").alias("size")).filter("size > 1")
    return (joined.join(smallest.select("root", "component_id"), "root", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")))


def keep_one_of_each(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each linked group: the one with the smallest id.

    Rows that repeat an id are told apart by their texts, and of equal rows
    one stays.  Rows without an id go only if their group has one with an id.
    Documents without shingles all stay.
    """
    key = F.xxhash64(text_col)
    marked = documents.select(F.struct(F.col(id_col).isNull(), id_col, key.alias("text_key")).alias("row"), text_col)
    groups = link_documents(marked, "row", text_col).filter("n_shingles > 0")
    goes = groups.filter("row <> component_id").select(F.col(f"row.{id_col}").alias("gone_id"), F.col("row.text_key").alias("gone_key"))
    repeated = groups.groupBy("row").count().filter("count > 1").select(F.col(f"row.{id_col}").alias("gone_id"), F.col("row.text_key").alias("gone_key"))
    goes, repeated = (broadcast_if_small(stored(t.distinct(), "dropped"), 32) for t in (goes, repeated.join(goes, ["gone_id", "gone_key"], "left_anti")))
    same = F.col(id_col).eqNullSafe(F.col("gone_id")) & (key == F.col("gone_key"))
    single = documents.join(goes, same, "left_anti")
    once = single.join(repeated, same, "left_semi").dropDuplicates([id_col, text_col])
    return single.join(repeated, same, "left_anti").unionByName(once)


def document_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: per document its shingle count and its group's smallest id."""
    return link_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
