"""The trie of conversation openings against one built in plain Python.  The chats are made up for these tests."""

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from geoscope.llm import prefix_trie


def _expected(rows, base, head):
    own = {}
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            own.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    digest = lambda t: hashlib.sha256(f"{len(t[2])}:{t[2]}{t[3]}".encode()).digest()
    own = {c: [t[2:] for t in sorted(turns, key=lambda t: (t[:2], digest(t)))] for c, turns in own.items()}
    nodes = {}
    for c in own:
        whole = own.get(base(c), [])[: head(c)] + own[c][head(c):]
        for d in range(len(whole) + 1):
            nodes.setdefault(tuple(whole[:d]), []).append((c, d == len(whole)))
    out = []
    for path, members in nodes.items():
        below = [p for p in nodes if p[: len(path)] == path]
        ends = ",".join(str(c) for c, last in sorted(members) if last)
        out.append((min(members)[0], len(path), min(nodes[path[:-1]])[0] if path else None, len(members), sum(len(p) == len(path) + 1 for p in below),
                    sum(all(last for _, last in nodes[p]) for p in below), sum((len(nodes[p]) - 1) * len(p[-1][1]) for p in below if p), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def _rows(n, seed):
    rng = random.Random(seed)
    rows = []
    for c in range(0, n * 3, 3):
        for turn in range(rng.choice([0, 1, 2, 3, 8, 30])):
            rows.append((c, None if rng.random() < 0.05 else turn, rng.choice(["user", "assistant", None]), rng.choice(["hi", "é😀", "", None, "how are you"]) if turn > 1 else "hi"))
    return [*rows, *rows[:20], (None, 1, "user", "no conversation")]


@pytest.mark.parametrize("factors", [None, [1, 0x9E3779B97F4A7C15]])
def test_trie_equals_one_built_from_whole_forks(spark, monkeypatch, factors):
    """With a factor of 1 turns commute, so that openings clash and the next factor is taken."""
    if factors:
        monkeypatch.setattr(prefix_trie, "FACTORS", factors)
    monkeypatch.setattr(prefix_trie, "BLOCK", 4)
    rows = _rows(120, 5)
    table = spark.createDataFrame([(*r, "spare", 7) for r in rows], "conv_id long, turn long, role string, text string, product string, depth int").repartition(5)
    found = prefix_trie.prefix_trie(table, F.col("conv_id") - F.col("conv_id") % 10, F.crc32(F.col("conv_id").cast("string").cast("binary")) % 6)
    assert sorted(map(tuple, found.collect()), key=str) == _expected(rows, lambda c: c - c % 10, lambda c: zlib.crc32(str(c).encode()) % 6)


def test_long_conversation_over_many_tasks(spark):
    rows = [(1, t, "user", str(t % 3)) for t in range(700)] + [(2, t, "user", str(t % 3)) for t in range(650)] + [(5, 0, "user", "0")]
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").repartition(8)
    assert sorted(map(tuple, prefix_trie.prefix_trie(table).collect()), key=str) == _expected(rows, lambda c: c, lambda c: 0)


def test_no_conversations(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
