"""Conversation repairs against an enumeration of all edits, and on odd rows."""

from __future__ import annotations

import random
import re

from lakeport.llm import conversation_repair as C

LEGAL = re.compile(r"(s?(ua)+)?\Z")
SCHEMA = "id long, turn long, role string, text string, Edit int"


def all_edits(rows, inserts=3):
    """The least (cost, edits) of all ways to repair the rows with a few inserted turns."""
    found = []

    def go(i, state, cost, edits, left):
        if i == len(rows) and state in ("", "a"):
            found.append((cost, edits))
        if left:
            go(i, C.TAKES[state], cost + 3, edits + "I", left - 1)
        if i < len(rows):
            initial, fault, _ = rows[i]
            go(i + 1, state, cost + 4, edits + "D", left)
            if fault in (None, "truncated"):
                extra = 3 if fault else 0
                if initial and initial in C.FOLLOWS[state]:
                    go(i + 1, initial, cost + extra, edits + "K", left)
                go(i + 1, C.TAKES[state], cost + extra + 3, edits + "R", left)

    go(0, "", 0, "", inserts)
    return min(found)


def test_edits_are_the_cheapest_and_then_the_least():
    random.seed(1)
    for n in [0, 1, 2, 3, 4, 5] * 60:
        rows = [(random.choice("uuaas x"), random.choice([None, None, None, "blank", "truncated", "duplicate"]), i) for i in range(n)]
        got = list(C.cheapest_edits(iter(rows)))
        assert "".join(e for e, _, _ in got) == all_edits(rows)[1], rows
        assert [r for e, _, r in got if e != "I"] == list(range(n))
        assert LEGAL.match("".join(i for _, i, _ in got))


def test_edits_come_as_soon_as_they_are_certain():
    taken = 0

    def endless():
        nonlocal taken
        while taken < 6000:
            taken += 1
            yield "ua"[taken % 2 - 1], None, taken

    edits = C.cheapest_edits(endless())
    for _ in range(5000):
        assert taken < 5010
        assert next(edits)[0] == "K"


def test_a_long_undecided_stretch():
    got = list(C.cheapest_edits(("u", None, i) for i in range(30_000)))
    assert "".join(e for e, _, _ in got) == "KR" * 15_000


def test_repaired_rows(spark):
    # Conversations made up for the test.
    rows = [
        (1, 0, "user", "Hi?"), (1, 1, "assistant", "Hello."), (1, 1, "assistant", "Hello."), (1, 2, "user", " \n"), (1, 3, "user", "Why? \n"), (1, 5, "user", "Because."),
        (2, 4, None, "Lost."), (3, None, "user", None), (3, 1, "tool", "x"), (None, 1, "user", "Is it?"), (None, 2, "assistant", "w " * 300_000 + "!"),
    ]
    df = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA).repartition(3)
    edits = C.repair_conversations(df, "id")
    got = {r.conversation: r for r in C.summarise_repairs(edits).collect()}
    assert {k: (r.audit, r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost) for k, r in got.items()} == {
        1: ("KKDDKR", 1, 1, 1, 0, 3, 11),
        2: ("D", 0, 0, 0, 0, 0, 4),
        3: ("DD", 0, 1, 0, 1, 1, 8),
        None: ("KK", 0, 0, 0, 0, 0, 0),
    }
    kept = [(r.new_role, r.text) for r in edits.where("conversation = 1 and new_role is not null").collect()]
    assert kept == [("user", "Hi?"), ("assistant", "Hello."), ("user", "Why? \n"), ("assistant", "Because.")]
    assert C.summarise_repairs(C.repair_conversations(df.limit(0), "id")).count() == 0
