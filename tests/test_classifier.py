import math
import random
from collections import Counter, defaultdict

import pytest
from geoscope.sources.tables import query_terms

MINI_QUERIES = [
    (1, "day"),
    (2, "good coffee"),
    (3, "good"),
    (4, "coffee coffee"),
    (5, "the  coffee"),
    (6, "day rain"),
    (7, "Good"),
]


def _answers(df, cls="place_name"):
    out = defaultdict(list)
    for r in df.collect():
        out[r.query_id].append((r[cls], r.score))
    return {k: sorted(v) for k, v in out.items()}


def test_query_lines_merge(spark):
    queries = spark.createDataFrame([(9, "b a"), (9, "a  "), (9, ""), (8, "   ")], "query_id long, text string")
    rows = sorted((r.query_id, r.term, r.n_terms) for r in query_terms(queries).collect())
    assert rows == [(9, "", 3), (9, "a", 3), (9, "b", 3)]


def _brute_force(posts, queries, lower_query=False):
    """Reference naive Bayes over Python lists, straight from the definition."""
    def toks(s):
        stripped = s.rstrip(" ")
        if s != "" and stripped == "":
            return []
        return stripped.split(" ")
    n_all = len(posts)
    n_c = Counter(p for p, _ in posts)
    d = Counter()
    for p, t in posts:
        for w in set(toks(t.lower())):
            d[(p, w)] += 1
    lines = defaultdict(list)
    for q, text in queries:
        lines[q].append(text.lower() if lower_query else text)
    out = {}
    for q, texts in lines.items():
        qset = {w for t in texts for w in toks(t)}
        if not qset:
            continue
        scores = {}
        for c in n_c:
            if all(d[(c, w)] > 0 for w in qset):
                scores[c] = math.log(n_c[c] / n_all) + sum(math.log(d[(c, w)] / n_c[c]) for w in qset)
        if scores:
            best = max(scores.values())
            out[q] = sorted(c for c, s in scores.items() if best - s <= 1e-12 * max(1.0, abs(best)) + 1e-12)
    return out
