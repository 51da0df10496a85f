"""Conversation repair: the search against all edits, blocks against whole conversations, odd rows."""

from __future__ import annotations

import heapq
import random

import pytest

from modmetrics.llm import turns
from modmetrics.llm.turns import ASSISTANT, BEGIN, SPEAKS_NEXT, cheapest_edits, repair_conversations


def all_edits(initials, faults, enter, leave):
    """Every way in the order of its cost and letters, until one is complete."""
    heap, seen = [(0, "", 0, enter)], set()
    while heap:
        cost, audit, at, state = heapq.heappop(heap)
        if at == len(initials) and state == leave:
            return cost, audit
        if (at, state) in seen:
            continue
        seen.add((at, state))
        heapq.heappush(heap, (cost + 3, audit + "I", at, SPEAKS_NEXT[state]))
        if at == len(initials):
            continue
        heapq.heappush(heap, (cost + 4, audit + "D", at + 1, state))
        if faults[at] in "bd":
            continue
        stay = 3 if faults[at] == "t" else 0
        spoken = {"s": 1, "u": 2, "a": 3}.get(initials[at])
        if spoken == SPEAKS_NEXT[state] or (spoken == 1 and state == BEGIN):
            heapq.heappush(heap, (cost + stay, audit + "K", at + 1, spoken))
        heapq.heappush(heap, (cost + stay + 3, audit + "R", at + 1, SPEAKS_NEXT[state]))


def test_the_search_finds_the_cheapest_and_first_edits():
    chance = random.Random(5)
    for _ in range(2000):
        n = chance.randint(0, 10)
        initials, faults = ("".join(chance.choice(letters) for _ in range(n)) for letters in ("sua?", "bdt...."))
        enter, leave = chance.randrange(4), chance.randrange(4)
        assert cheapest_edits(initials, faults, enter, leave) == all_edits(initials, faults, enter, leave)


def test_long_conversations_are_searched_in_proportion(monkeypatch):
    steps = []
    count = turns.edits_of
    monkeypatch.setattr(turns, "edits_of", lambda *a: steps.append(1) or count(*a))
    for n in (500, 2000):
        steps.clear()
        cheapest_edits("uuas" * (n // 4), "t.t." * (n // 4), BEGIN, ASSISTANT)
        assert len(steps) < 10 * n


# Made-up chat turns.
CHAT = [
    (1, 0, "user", "Hi?"), (1, 1, "assistant", "Hello."), (1, 1, "assistant", "Hello."), (1, 4, "user", "And then"),
    (2, 0, "system", "Be kind."), (2, 1, "assistant", "Yes."), (2, None, "user", "What?"),
    (3, 0, None, None), (3, 1, "user", " \n"),
    (4, 0, "tool", "x."), (4, 1, "assistant", "Hi?"),
    (None, 7, "user", "Who am I?"),
]


def repaired(spark, rows, **options):
    report, remaining = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), **options)
    lines = {}
    for r in sorted(remaining.collect(), key=lambda r: (str(r.conv_id), r.block is not None, r.block, r.place)):
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    return {r.conv_id: (*tuple(r)[1:], lines.get(r.conv_id, [])) for r in report.collect()}


def test_hand_worked_conversations(spark):
    got = repaired(spark, CHAT)
    assert got[1] == (2, 0, 1, 1, 1, 8, "KKDD", ["user:Hi?", "assistant:Hello."])
    assert got[2] == (0, 0, 0, 0, 2, 4, "KDK", ["user:What?", "assistant:Yes."])
    assert got[3] == (0, 2, 0, 0, 1, 8, "DD", [])
    assert got[4] == (0, 0, 0, 0, 1, 3, "RK", ["user:x.", "assistant:Hi?"])
    assert got[None] == (0, 0, 0, 0, 0, 3, "KI", ["user:Who am I?", "assistant:"])


@pytest.mark.parametrize("block", [1, 3])
def test_blocks_give_what_whole_conversations_give(spark, block):
    chance = random.Random(9)
    said = ["Yes.", "No", "", "Why?", "Why not!"]
    rows = [(c, t, chance.choice(["user", "assistant", "system", "x"]), chance.choice(said) + str(chance.randrange(9)) * chance.randrange(2))
            for c in range(30) for t in range(chance.randrange(1, 12)) for _ in range(chance.choice([1, 1, 1, 2]))]
    assert repaired(spark, rows, block=block) == repaired(spark, rows)


def test_an_empty_table_gives_no_rows(spark):
    assert repaired(spark, []) == {}
