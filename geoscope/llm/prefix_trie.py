"""The trie of conversation openings: which turns conversations share, and what storing them once would save.

Conversations may be forks: the first turns of another conversation, then their
own.  A run of turns has a fingerprint that is a product over its turns, so the
fingerprint of a fork's opening follows from those of its two parts, and no
fork is ever built.  Openings with equal fingerprints are one node once the
stored digests of their last turns and their parents agree as well; else all
are fingerprinted anew with another factor.

Each node belongs to the smallest conversation that runs through it.  So the
nodes of one conversation are the lower end of its path, and sums over
subtrees need no walk: a conversation adds the totals of its own nodes to all
nodes above them.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoscope.llm.tables import stored
from geoscope.llm.words import mix

# Odd factors of the products, tried in turn.
FACTORS = [0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F]
# Running sums along one conversation are taken over blocks of so many turns, then over blocks.
BLOCK = 4096
NODE = ["depth", "product"]


def powers(factor: int, exponents: np.ndarray) -> np.ndarray:
    """``factor`` to each exponent, modulo 2^64."""
    out, square = np.ones(len(exponents), np.uint64), np.full(1, factor, np.uint64)
    left = exponents.astype(np.uint64)
    while left.any():
        out = np.where(left & np.uint64(1), out * square, out)
        left, square = left >> np.uint64(1), square * square
    return out


def _symbol(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """What a turn, known by two halves of its digest, is in a product."""
    return mix(x.view(np.uint64) + mix(y.view(np.uint64)))


def _batch(columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns.values()], list(columns))


def _numbers(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    return {name: column.to_numpy(zero_copy_only=False) for name, column in zip(batch.schema.names, batch.columns)}


def _scanned(factor: int):
    """Numbers the sorted turns of each conversation and multiplies them up, as far as the task's rows go."""
    inverse = pow(factor, -1, 1 << 64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, open_id, open_at, open_product = TaskContext.get().partitionId(), None, 0, np.uint64(0)
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            ids, chars = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            x, y = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.int64).reshape(n, 4)[:, :2].T.copy()
            at = np.arange(n)
            begins = np.maximum.accumulate(np.where(np.concatenate([[True], ids[1:] != ids[:-1]]), at, 0))
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_symbol(x, y) * powers(inverse, at), dtype=np.uint64)])
            product = (sums[1:] - sums[begins]) * powers(factor, at)
            at = at - begins + 1
            going_on = (ids == open_id) & (begins == 0) if open_id is not None else np.zeros(n, bool)
            product = np.where(going_on, product + open_product * powers(factor, at), product)
            at = np.where(going_on, at + open_at, at)
            open_id, open_at, open_product = ids[-1], at[-1], product[-1]
            yield _batch({"conv_id": ids, "part": np.full(n, part), "at": at, "product": product, "x": x, "y": y, "n_chars": chars})
    return run


def _joined_up(turns: DataFrame, factor: int) -> DataFrame:
    """Adds what earlier tasks saw of a conversation.  Reads one row for each task on the driver."""
    parts = (turns.groupBy("part").agg(F.min("conv_id").alias("first"), F.max("conv_id").alias("last"),
                                       F.max(F.struct("conv_id", "at", "product")).alias("end")).orderBy("part").collect())
    size = max((p.part for p in parts), default=0) + 1
    ids, counts, products = np.full(size, -1), np.zeros(size, np.int64), np.zeros(size, np.uint64)
    known, n, product = None, 0, 0
    for p in parts:
        if p.first == known:
            ids[p.part], counts[p.part], products[p.part] = known, n, product
        through = p.first == p.last == known
        product = (p.end.product + (product * pow(factor, p.end.at, 1 << 64) if through else 0)) % (1 << 64)
        known, n = p.last, p.end.at + (n if through else 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            c = _numbers(batch)
            part, at = c.pop("part"), c["at"]
            before = np.where((ids[part] == c["conv_id"]) & (counts[part] > 0), counts[part], 0)
            c["product"] = c["product"].view(np.uint64) + np.where(before > 0, products[part] * powers(factor, at), np.uint64(0))
            c["at"] = at + before
            yield _batch(c)
    return turns.mapInArrow(run, "conv_id long, at long, product long, x long, y long, n_chars long")


def _composed(factor: int):
    """Products of whole openings, and of the same without their last turn."""
    inverse = np.uint64(pow(factor, -1, 1 << 64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            c = _numbers(batch)
            steps, head, cut = c.pop("steps"), c.pop("head").view(np.uint64), c.pop("cut").view(np.uint64)
            c["product"] = c["product"].view(np.uint64) + (head - cut) * powers(factor, steps)
            c["parent"] = np.where(c["depth"] > 1, (c["product"] - _symbol(c["x"], c["y"])) * inverse, np.uint64(0))
            yield _batch(c)
    return run


def _openings(turns: DataFrame, base: Column, head: Column, longest_head: int, factor: int) -> DataFrame:
    """A row for every opening of every conversation, the empty one included."""
    own = _joined_up(turns, factor)
    turn = F.struct("at", "product", "x", "y", "n_chars")
    heads = stored(own.groupBy("conv_id").agg(
        F.max("at").alias("size"), F.array_sort(F.collect_list(F.when(F.col("at") <= longest_head, turn))).alias("turns")), "heads")
    bases = heads.select(F.col("conv_id").alias("base"), F.col("turns").alias("base_turns"))
    product_at = lambda turns, n: F.when(n > 0, F.get(turns, n - 1)["product"]).otherwise(0)
    convs = heads.withColumns({"base": base, "head": F.least(head.cast("int"), F.lit(longest_head))}).join(bases, "base", "left").select(
        "conv_id", "size", "head", F.coalesce(F.slice("base_turns", 1, F.col("head")), F.slice("turns", 1, 0)).alias("taken"),
        product_at(F.col("turns"), F.least("head", "size")).alias("cut"))
    convs = stored(convs.withColumns({"n_head": F.size("taken"), "head_product": product_at(F.col("taken"), F.size("taken"))}), "forks")

    zero = F.lit(0).cast("long")
    tail = own.join(convs.select("conv_id", "size", "head", "n_head", "head_product", "cut"), "conv_id").filter("at > head").select(
        "conv_id", (F.col("n_head") + F.col("at") - F.col("head")).alias("depth"), "product", "x", "y", "n_chars",
        (F.col("at") == F.col("size")).cast("long").alias("ends"), (F.col("at") - F.col("head")).alias("steps"), F.col("head_product").alias("head"), "cut")
    root = F.struct(zero.alias("at"), zero.alias("product"), zero.alias("x"), zero.alias("y"), zero.alias("n_chars"))
    start = convs.select("conv_id", "size", "head", "n_head", F.explode(F.concat(F.array(root), "taken")).alias("t")).select(
        "conv_id", F.col("t.at").alias("depth"), "t.product", "t.x", "t.y", "t.n_chars",
        ((F.col("size") <= F.col("head")) & (F.col("t.at") == F.col("n_head"))).cast("long").alias("ends"), zero.alias("steps"), zero.alias("head"), zero.alias("cut"))
    return start.union(tail).mapInArrow(_composed(factor), "conv_id long, depth long, product long, x long, y long, n_chars long, ends long, parent long")


def _nodes(openings: DataFrame) -> DataFrame:
    """Openings with equal fingerprints; ``same`` tells whether they are equal turn by turn."""
    same = " and ".join(f"min({c}) = max({c})" for c in ("x", "y", "parent", "n_chars"))
    return openings.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.sum("ends").alias("n_ends"), F.min("parent").alias("parent"),
        ((F.count("*") - 1) * F.max("n_chars")).alias("saved"), F.expr(same).alias("same"))


def _saved_below(nodes: DataFrame) -> DataFrame:
    """For every node what it and the deeper nodes of the same conversation save."""
    blocked = nodes.select("conv_id", *NODE, "saved", F.floor(F.col("depth") / BLOCK).alias("block"))
    deeper = Window.partitionBy("conv_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    later = blocked.groupBy("conv_id", "block").agg(F.sum("saved").alias("s")).select("conv_id", "block", F.coalesce(F.sum("s").over(deeper), F.lit(0)).alias("later"))
    inside = F.sum("saved").over(Window.partitionBy("conv_id", "block").orderBy(F.desc("depth")))
    return blocked.withColumn("inside", inside).join(later, ["conv_id", "block"]).select(*NODE, (F.col("inside") + F.col("later")).alias("own_saved"))


def _lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Comma-joined ids for each run of rows of one node."""
    for batch in batches:
        depth, product, ids = (c.to_numpy() for c in batch.columns)
        begins = np.flatnonzero(np.concatenate([[True], (depth[1:] != depth[:-1]) | (product[1:] != product[:-1])])) if len(ids) else np.zeros(0, int)
        lists = [",".join(map(str, part.tolist())) for part in np.split(ids, begins[1:])] if len(ids) else []
        yield pa.RecordBatch.from_arrays([pa.array(depth[begins]), pa.array(product[begins]), pa.array(ids[begins]), pa.array(lists, pa.string())], [*NODE, "first", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the lists of each node, which follow one another."""
    key, state = None, None
    for batch in batches:
        done = []
        for depth, product, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if (depth, product) != key:
                if key:
                    done.append((*key, state.hexdigest()))
                key, state = (depth, product), hashlib.sha256(ids.encode())
            else:
                state.update(b"," + ids.encode())
        yield pa.RecordBatch.from_pylist([dict(zip([*NODE, "ends_sha256"], d)) for d in done], pa.schema([("depth", pa.int64()), ("product", pa.int64()), ("ends_sha256", pa.string())]))
    if key:
        yield pa.RecordBatch.from_pylist([dict(zip([*NODE, "ends_sha256"], (*key, state.hexdigest())))])


def _end_digests(openings: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids of the conversations that end at each node."""
    ends = openings.filter("ends = 1").select(*NODE, "conv_id")
    lists = ends.repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id").mapInArrow(_lists, "depth long, product long, first long, ids string")
    return lists.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInArrow(_digests, "depth long, product long, ends_sha256 string")


def prefix_trie(conversations: DataFrame, base: Column | None = None, head: Column | None = None, longest_head: int = 5) -> DataFrame:
    """The trie of ``conversations(conv_id, turn, role, text)``, one row for each distinct opening.

    With ``base`` and ``head``, expressions of ``conv_id``, a conversation is
    the first ``head`` turns (at most ``longest_head``) of conversation
    ``base``, or none if there is no such conversation, and then its own turns
    after its first ``head``.

    Turns are ordered by ``turn``, null first, and rows of one turn by their
    digest, so repeated rows are repeated turns.  A null role or text equals an
    empty one.  Rows without ``conv_id`` are left out, other columns ignored.
    Returns ``conv_id`` (the smallest through the node), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and
    ``saved_tokens`` (of the subtree; a node saves its last turn's characters
    for all conversations but one) and ``ends_sha256`` (of the ids that end there).
    """
    base = F.col("conv_id") if base is None else base
    head = F.lit(0) if head is None else head
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    turns = (conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", digest.alias("digest"), F.length(text).cast("long").alias("n_chars"))
             .repartitionByRange("conv_id", F.asc_nulls_first("turn"), "digest").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "digest")
             .select("conv_id", "digest", "n_chars"))
    for factor in FACTORS:
        scanned = stored(turns.mapInArrow(_scanned(factor), "conv_id long, part long, at long, product long, x long, y long, n_chars long"), "turns")
        openings = stored(_openings(scanned, base, head, longest_head, factor), "openings")
        nodes = stored(_nodes(openings), "nodes")
        if nodes.filter("not same").isEmpty():
            break
    else:
        raise RuntimeError("no factor tells all openings apart")

    # Each conversation's own nodes reach from ``top`` to ``bottom``; one that nothing goes on from is a leaf.
    paths = stored(nodes.groupBy("conv_id").agg(F.min("depth").alias("top"), F.max("depth").alias("bottom"), F.sum("saved").alias("total"),
                                                F.max((F.col("n_ends") == F.col("n_convs")).cast("long")).alias("leaf")), "paths")
    above = openings.join(paths, "conv_id").filter("depth < top").groupBy(*NODE).agg(
        F.sum("total").alias("total_above"), F.sum("leaf").alias("leaves_above"), F.sum((F.col("depth") == F.col("top") - 1).cast("long")).alias("branches"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("product").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    count = lambda c: F.coalesce(c, F.lit(0))
    return (nodes.join(parents, ["depth", "parent"], "left").join(paths.select("conv_id", "bottom", "leaf"), "conv_id")
            .join(_saved_below(nodes), NODE).join(above, NODE, "left").join(_end_digests(openings), NODE, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", ((F.col("depth") < F.col("bottom")).cast("long") + count("branches")).alias("n_children"),
                    (F.col("leaf") + count("leaves_above")).alias("n_leaves"), (F.col("own_saved") + count("total_above")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
