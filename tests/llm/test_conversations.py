"""Repair of conversations against a search over all edits.  All turns are made up, some deliberately broken."""

import heapq
import random
import re

import pytest

from clicklab.llm import conversations as cv

SOUND = re.compile(r"(s?(ua)+)?")


def by_search(turns):
    """Cheapest (cost, edits) of (role letter, fault) turns by Dijkstra's search over turn and last role."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, edits, i, said = heapq.heappop(queue)
        if i == len(turns) and SOUND.fullmatch(said):
            return cost, edits
        state = i, said[-1:], len(said) == 0
        if state in done:
            continue
        done.add(state)

        def go(more, edit, j, role):
            after = said + role
            if any(SOUND.fullmatch(after + end) for end in ("", "a", "ua")):
                heapq.heappush(queue, (cost + more, edits + edit, j, after))

        for role in "ua":
            go(3, "I", i, role)
        if i < len(turns):
            role, fault = turns[i]
            go(4, "D", i + 1, "")
            if fault not in ("b", "d"):
                extra = 3 if fault == "t" else 0
                go(extra, "K", i + 1, role or "x")
                for other in "ua":
                    go(3 + extra, "R", i + 1, other)


def test_edits_are_the_cheapest():
    rng = random.Random(3)
    for _ in range(1500):
        turns = [(rng.choice("suuaaat"), rng.choice(["", "", "", "b", "d", "t"])) for _ in range(rng.randrange(9))]
        assert cv.cheapest_edits(iter(turns)) == by_search(turns), turns


def test_long_conversations():
    turns = [("s", "")] + [("u", ""), ("a", "")] * 20_000
    assert cv.cheapest_edits(iter(turns)) == (0, "K" * 40_001)
    assert cv.cheapest_edits(iter(turns + [("u", "")])) == (3, "K" * 40_002 + "I")


@pytest.fixture(scope="module")
def turns(spark):
    rows = [
        (1, 1, "system", "Be kind."), (1, 2, "user", "Hi!"), (1, 3, "assistant", "Hello."),
        (2, 1, "user", "Why?"), (2, 1, "user", "Why?"), (2, 5, "assistant", "It is"), (2, None, "user", "  "),
        (3, 4, "assistant", "Yes. \n"), (3, 7, "tool", "x" * 100_000 + "!"),
        (4, 1, None, None),
        (None, 1, "user", "A."), (None, 2, "assistant", "B."),
    ]
    rows = [(*r, "own") for r in rows]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string").repartition(4)


def test_faults_and_repairs(spark, turns):
    plans = cv.plan_repairs(turns)
    found = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 1, 1, 1, 2, 11, "DKDK"),
        3: (2, 0, 0, 0, 1, 6, "RR"),
        4: (0, 1, 0, 0, 0, 4, "D"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    said = {}
    for r in cv.repaired_turns(turns, plans).collect():
        said.setdefault(r.conv_id, []).append((r.place, r.role, r.text[:5], r.edit))
    assert said[1] == [(0, "system", "Be ki", "K"), (1, "user", "Hi!", "K"), (2, "assistant", "Hello", "K")]
    assert said[2] == [(0, "user", "Why?", "K"), (1, "assistant", "It is", "K")]
    assert 4 not in said and len(said[None]) == 2


def test_no_conversations(spark, turns):
    none = turns.limit(0)
    assert cv.plan_repairs(none).count() == cv.repaired_turns(none, cv.plan_repairs(none)).count() == 0
