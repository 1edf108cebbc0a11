"""Repairs the turn structure of chats at least cost: an opening system turn at most, then user and assistant in turn.

The edits of a chat are the arcs of a lattice: its columns are the places
between rows, its four nodes there say which role came last.  An auction
prices the nodes: a path grows along the cheapest arc while that keeps to the
price of its end, else the price rises and the path shrinks.  Origins are taken
from the last column back, and the prices stay, so each path is short.  In the
end a node's price is its distance, and exactly the arcs of cheapest repairs
are tight; following the first letter among them gives the first repair.
"""

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
# Nodes of a column: nothing so far, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
LEGAL = {"su", "ua", "au"}

# One character for each row: the initial of its role, in capitals if truncated; x must go, o is any other role.
SHAPES = "suaoSUAOx"


def _arcs(shape: str, node: int) -> Iterator[tuple[str, int, int]]:
    """Edit, cost and next node of every arc.  Nodes are numbered column by column."""
    column, last = divmod(node, 4)
    following = ASSISTANT if last == USER else USER
    if column < len(shape):
        row = shape[column]
        yield "D", DELETE, node + 4
        if row != "x":
            extra = TRUNCATED * row.isupper()
            own = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(row.lower())
            if own == following or (own == SYSTEM and last == START):
                yield "K", extra, 4 * (column + 1) + own
            yield "R", REROLE + extra, 4 * (column + 1) + following
    yield "I", INSERT, 4 * column + following


def distances(shape: str) -> list[int]:
    """The auction: for every node of the lattice the cost of the cheapest repair from there on."""
    price, settled = [0] * (4 * len(shape) + 4), [False] * (4 * len(shape) + 4)
    settled[-4 + START] = settled[-4 + ASSISTANT] = True
    for origin in reversed(range(len(price))):
        path = [origin]
        while not settled[path[-1]]:
            end = path[-1]
            cost, nearest = min((cost + price[n], n) for _, cost, n in _arcs(shape, end))
            if price[end] == cost:
                path.append(nearest)
            else:
                price[end] = cost
                if end != origin:
                    path.pop()
        for node in path:
            settled[node] = True
    return price


@lru_cache(1 << 16)
def cheapest_edits(shape: str) -> tuple[int, tuple[tuple[str, int], ...]]:
    """Cost and edits of the cheapest repair, the first by its letters; each edit with the role it leads to."""
    price, node, edits = distances(shape), START, []
    while price[node] or node < 4 * len(shape):
        edit, _, node = min(a for a in _arcs(shape, node) if a[1] + price[a[2]] == price[node])
        edits.append((edit, node % 4))
    return price[START], tuple(edits)


def repair(rows: list[tuple[int | None, str, str]]) -> dict:
    """Faults and cheapest repair of one chat, given as ``(turn, role, text)`` in order."""
    shape, seen, counts = "", set(), {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        words, kind = text.rstrip(SPACE), role[:1] if role[:1] in ("s", "u", "a") else "o"
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None
        if fault:
            counts[fault] += 1
            kind = kind.upper() if fault == "truncated" else "x"
        seen.add((role, text))
        shape += kind
    turns = {turn for turn, _, _ in rows if turn is not None}
    cost, edits = cheapest_edits(shape)
    repaired, left = [], iter(rows)
    for edit, node in edits:
        _, role, text = (None, "", "") if edit == "I" else next(left)
        if edit != "D":
            repaired.append({"role": role if edit == "K" else ROLES[node], "text": text})
    return {"gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0, **counts,
            "illegal": sum(a[1][:1] + b[1][:1] not in LEGAL for a, b in zip(rows, rows[1:])),
            "cost": cost, "audit": "".join(e for e, _ in edits), "repaired": repaired}


REPORT = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()),
                    ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads sorted rows and holds one chat at a time."""
    open_id, rows = None, []
    for batch in batches:
        done = []
        for conv_id, present, *row in zip(*(c.to_pylist() for c in batch.columns)):
            if conv_id != open_id:
                if open_id is not None:
                    done.append({"conv_id": open_id, **repair(rows)})
                open_id, rows = conv_id, []
            if present:
                rows.append(tuple(row))
        yield pa.RecordBatch.from_pylist(done, REPORT)
    if open_id is not None:
        yield pa.RecordBatch.from_pylist([{"conv_id": open_id, **repair(rows)}], REPORT)


def repair_conversations(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Faults, edits and repaired turns of every chat of ``conversations(conv_id, turn, role, text)``.

    A row is blank, or repeats role and text of an earlier one, or is
    truncated: it doesn't end in ``.``, ``!`` or ``?``.  The first two must be
    deleted.  ``gaps`` are missing turn numbers, ``illegal`` counts neighbours
    out of turn.  ``audit`` has a letter for each edit in order: Keep, Rerole,
    Delete, Insert; ``repaired`` holds the turns that it leaves.

    Turns go by number, null first, then by role and text.  Null role or text
    equals an empty one.  Chats of ``ids(conv_id)`` without rows are reported
    as empty; rows without ``conv_id`` are left out, other columns ignored.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    rows = conversations.select(F.col("conv_id").cast("long"), F.lit(True).alias("present"), F.col("turn").cast("long"), text("role"), text("text"))
    if ids is not None:
        rows = rows.union(ids.select(F.col("conv_id").cast("long"), F.lit(False), F.lit(None), F.lit(""), F.lit("")))
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "text"]
    schema = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
              "repaired array<struct<role: string, text: string>>")
    return rows.filter("conv_id is not null").repartition("conv_id").sortWithinPartitions(*order).mapInArrow(_reports, schema)
