"""Exact copies against grouping in plain Python.  The rows are made up for these tests."""

import hashlib
import re

from pyspark.sql import functions as F

from geoscope.llm import exact_dedup

TEXTS = ["a b", "a  b", "a\t\nb", "a b ", None, "", " ", "\x0b", "a b", "A b", "x" * 200_000, "x" * 200_000, *(f"text {i % 7}" for i in range(40)), "a b"]


def _expected(rows):
    groups = {}
    for i, (doc_id, text) in enumerate(rows):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append((doc_id is None, doc_id, i))
    out = []
    for text, members in groups.items():
        first = min(members, key=lambda m: (m[0], m[1] or 0, m[2]))
        out += [(m[1], first[1], len(members), m == first, hashlib.sha256(text.encode()).hexdigest()) for m in members]
    return sorted(out, key=str)


def _write(spark, rows, path, name):
    table = spark.createDataFrame([(i, t, "spare", 1) for i, t in rows], "doc_id long, text string, digest string, row int")
    table.coalesce(1).write.mode("append").parquet(f"{path}/{name}")


def _marked(spark, path, state):
    found = exact_dedup.mark_copies(spark, path, state).collect()
    return sorted(((r.id, r.keep_id, r.group_size, r.kept) for r in found), key=str)


def test_copies_of_documents(spark, scratch):
    rows = [*enumerate(TEXTS), (None, "text 1"), (None, "no id"), (3, "a b ")]
    _write(spark, rows, scratch, "documents.parquet")
    assert sorted((tuple(r) for r in exact_dedup.document_copies(spark, scratch).collect()), key=str) == _expected(rows)


def test_new_files_join_the_remembered_texts(spark, scratch):
    rows = list(enumerate(TEXTS))
    for part in (rows[20:], rows[:20]):
        _write(spark, part, scratch, "arriving")
        exact_dedup.remember_texts(spark, f"{scratch}/arriving", f"{scratch}/state")
    exact_dedup.remember_texts(spark, f"{scratch}/arriving", f"{scratch}/state")
    assert _marked(spark, f"{scratch}/arriving", f"{scratch}/state") == sorted((r[:4] for r in _expected(rows)), key=str)


def test_equal_digests_of_different_texts_stay_apart(spark, scratch):
    rows = list(enumerate(TEXTS))
    _write(spark, rows, scratch, "documents.parquet")
    path = f"{scratch}/documents.parquet"
    exact_dedup.remember_texts(spark, path, f"{scratch}/state", digest=lambda text: F.encode(F.pmod(F.length(text), F.lit(3)).cast("string"), "UTF-8"))
    assert _marked(spark, path, f"{scratch}/state") == sorted((r[:4] for r in _expected(rows)), key=str)


def test_no_documents(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    assert exact_dedup.document_copies(spark, scratch).count() == 0
