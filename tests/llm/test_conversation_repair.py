"""Chat repair against trying all edits, over made-up chats with deliberate faults."""

import re
from heapq import heappop, heappush
from itertools import product

import pytest

from geoscope.llm import conversation_repair as cr


def _brute_force(shape):
    """Cheapest edits by trying them all in order of cost and letters."""
    queue = [(0, "", 0, "")]
    while queue:
        cost, audit, at, roles = heappop(queue)
        if at == len(shape) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if at < len(shape):
            row, extra = shape[at], 5 * shape[at].isupper()
            heappush(queue, (cost + 2, audit + "D", at + 1, roles))
            if row != "x":
                heappush(queue, (cost + extra, audit + "K", at + 1, roles + row.lower()))
                for role in "ua":
                    heappush(queue, (cost + 1 + extra, audit + "R", at + 1, roles + role))
        for role in "ua":
            heappush(queue, (cost + 5, audit + "I", at, roles + role))


@pytest.mark.parametrize("length", range(5))
def test_edits_equal_brute_force(length):
    for shape in product("suaUx" if length == 4 else cr.SHAPES, repeat=length):
        cost, edits = cr.cheapest_edits("".join(shape))
        assert (cost, "".join(e for e, _ in edits)) == _brute_force("".join(shape)), shape


def test_cost_of_a_long_chat_grows_by_its_pattern():
    cost = lambda n: cr.cheapest_edits("s" + "uaUxao" * n)[0]
    assert cost(2000) == cost(2) + 1998 * (cost(3) - cost(2))


def test_faults_and_repaired_turns(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes?"), (1, 1, "assistant", "Yes?"), (1, 4, "user", "And"), (1, 5, "assistant", " \n"),
            (2, None, None, None), (3, 0, "system", "Be brief."), (3, 1, "assistant", "Oh!"), (3, 2, "assistant", "Well."), (None, 1, "user", "Lost."), (5, 1, "user", "é" * 100_000 + ".")]
    table = spark.createDataFrame([(*r, 9) for r in rows], "conv_id int, turn int, role string, text string, cost int")
    ids = spark.createDataFrame([(1,), (4,), (None,)], "conv_id int")
    found = {r.conv_id: r for r in cr.repair_conversations(table, ids).collect()}
    assert {i: tuple(r)[1:8] for i, r in found.items()} == {
        1: (2, 1, 1, 1, 0 + 1, 6, "KKDDD"), 2: (0, 1, 0, 0, 0, 2, "D"), 3: (0, 0, 0, 0, 2, 1, "KRK"), 4: (0, 0, 0, 0, 0, 0, ""), 5: (0, 0, 0, 0, 0, 2, "D")}
    assert [tuple(t) for t in found[3].repaired] == [("system", "Be brief."), ("user", "Oh!"), ("assistant", "Well.")]
    assert cr.repair_conversations(table.limit(0)).count() == 0
