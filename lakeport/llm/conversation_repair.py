"""Repair conversations whose turns are missing, empty, repeated, cut off or given to the wrong speaker.

A repaired conversation begins with at most one system turn and then alternates
between user and assistant, ending with the assistant.  Of all ways to get there
the cheapest is taken: keep a row, give it the other role, delete it, or insert an
empty turn.

The search reads a conversation once, in order.  For every role that the repaired
part may end with it holds the cheapest edits so far, as paths in one tree.  A node
counts what still refers to it and goes with its last path.  As soon as all paths
share their first edits, these are final and leave the tree, so memory holds only
the stretch that is still undecided, however long a conversation is.  Between equal
costs the paths are compared where they part, over all their edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
#: Initials that may follow each initial ('' is the beginning), and the one that a changed or inserted turn takes.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
TAKES = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
OUTPUT_ROWS = 1000


class Node:
    """One edit of a path.

    `refs` counts the nodes after it, and one more while a path ends here.
    `jump` leads to an ancestor far up, so that paths are compared in few steps.
    """

    __slots__ = ("depth", "edit", "initial", "jump", "parent", "refs", "row")

    def __init__(self, parent: Node | None, edit: str = "", initial: str = "", row: tuple | None = None):
        self.parent, self.edit, self.initial, self.row, self.refs = parent, edit, initial, row, 1
        self.depth, self.jump = 0, self
        if parent is not None:
            parent.refs += 1
            self.depth = parent.depth + 1
            far = parent.jump
            self.jump = far.jump if parent.depth - far.depth == far.depth - far.jump.depth else parent


def ancestor(node: Node, depth: int) -> Node:
    """The node of the given depth on the path to `node`."""
    while node.depth > depth:
        node = node.jump if node.jump.depth >= depth else node.parent
    return node


def is_less(a: Node, edit_a: str, b: Node, edit_b: str) -> bool:
    """Whether the edits on the path to a, and then edit_a, come before those of b and edit_b."""
    shallow = min(a.depth, b.depth)
    x, y = ancestor(a, shallow), ancestor(b, shallow)
    if x is y:
        return (edit_a if a is x else ancestor(a, shallow + 1).edit) < (edit_b if b is y else ancestor(b, shallow + 1).edit)
    while x.parent is not y.parent:
        x, y = (x.parent, y.parent) if x.jump is y.jump else (x.jump, y.jump)
    return x.edit < y.edit


def release(node: Node) -> None:
    """End no path here any more, and take away the nodes that no other path needs."""
    node.refs -= 1
    while node.refs == 0 and node.parent is not None:
        parent, node.parent = node.parent, None
        parent.refs -= 1
        node = parent


def cheapest_edits(rows: Iterator[tuple[str, str | None, object]]) -> Iterator[tuple[str, str, object]]:
    """The edits that repair a conversation, in order, each as soon as it is certain.

    A row is its role's initial, its fault (blank, duplicate, truncated or
    None) and anything that is to come back with its edit.  An edit is its
    letter, the initial of the turn's role afterwards ('' if deleted) and that
    thing (None if inserted).
    """
    root = Node(None)
    best: dict[str, tuple[int, Node]] = {"": (0, root)}

    def offer(found: dict, state: str, cost: int, tip: Node, edit: str) -> None:
        if state not in found or cost < found[state][0] or (cost == found[state][0] and is_less(tip, edit, *found[state][1:])):
            found[state] = (cost, tip, edit)

    def grow(found: dict, row: object) -> dict[str, tuple[int, Node]]:
        return {state: (cost, Node(tip, edit, "" if edit == DELETE else state, row)) for state, (cost, tip, edit) in found.items()}

    def worth_keeping(best: dict[str, tuple[int, Node]]) -> dict[str, tuple[int, Node]]:
        """Without paths that must lose: all that may follow the beginning or a system turn may follow the assistant, but for a system turn."""
        most = {"": best["a"][0] + DELETE_COST, "s": best["a"][0]}
        for state in [s for s in best if best[s][0] > most.get(s, best[s][0])]:
            release(best.pop(state)[1])
        return best

    def with_inserts(best: dict[str, tuple[int, Node]]) -> dict[str, tuple[int, Node]]:
        waiting = dict(best)
        while waiting:
            state = min(waiting, key=lambda s: waiting[s][0])
            cost, tip = waiting.pop(state)
            to, old = TAKES[state], best.get(TAKES[state])
            if old is None or cost + INSERT_COST < old[0] or (cost + INSERT_COST == old[0] and is_less(tip, INSERT, old[1].parent, old[1].edit)):
                best[to] = waiting[to] = (cost + INSERT_COST, Node(tip, INSERT, to))
                if old is not None:
                    release(old[1])
        return best

    best = with_inserts(best)
    for initial, fault, row in rows:
        found: dict[str, tuple[int, Node, str]] = {}
        for state, (cost, tip) in best.items():
            offer(found, state, cost + DELETE_COST, tip, DELETE)
            if fault in (None, "truncated"):
                stays = cost + (TRUNCATED_COST if fault else 0)
                if initial and initial in FOLLOWS[state]:
                    offer(found, initial, stays, tip, KEEP)
                offer(found, TAKES[state], stays + REROLE_COST, tip, REROLE)
        before, best = best, worth_keeping(with_inserts(grow(found, row)))
        for _, tip in before.values():
            release(tip)
        some = best["a"][1]
        while root.refs == 1 and some is not root:
            root = ancestor(some, root.depth + 1)
            root.parent = None
            yield root.edit, root.initial, root.row
            root.row = None
    ends = [best[state] for state in ("", "a") if state in best]
    tip = ends[0][1]
    if len(ends) == 2 and (ends[1][0] < ends[0][0] or (ends[1][0] == ends[0][0] and is_less(ends[1][1], "", ends[0][1], ""))):
        tip = ends[1][1]
    last = []
    while tip is not root:
        last.append((tip.edit, tip.initial, tip.row))
        tip = tip.parent
    yield from reversed(last)


def in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(x) for x in row if isinstance(x, str))
        if len(held) == OUTPUT_ROWS or size > 1 << 24:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for first in range(0, len(batch), OUTPUT_ROWS):
            yield from zip(*(c.to_pylist() for c in batch.slice(first, OUTPUT_ROWS).columns), strict=True)


def repair_conversations(df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The edits that repair each conversation, one row each, in order.

    Columns: `conversation`, `turn`, `role` and `text` of the row as it was
    (null if inserted), `fault` (blank, duplicate, truncated or null), `edit`
    (K keep, R change the role, D delete, I insert) and `new_role` (null if
    deleted).  The repaired conversation is the rows with a `new_role`; inserted
    ones have no text.  Rows are taken by turn, null turns first and equal turns
    by role and text.  A null role fits nowhere, and a null text is blank.  A row
    of equal role and text as an earlier one is a duplicate.  Other columns are
    left out.

    All rows of a conversation are in one partition, next to each other.
    """
    rows = df.select(*[df[f"`{c}`"].alias(n) for c, n in ((conversation, "conversation"), (turn, "turn"), (role, "role"), (text, "text"))]).repartition("conversation")
    # The window uses the same partitions, so texts are shuffled once.
    earlier = F.row_number().over(Window.partitionBy("conversation", "role", "text").orderBy(F.col("turn").asc_nulls_first()))
    fault = (
        F.when(~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)), "blank")
        .when(F.col("earlier") > 1, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    judged = rows.withColumn("earlier", earlier).withColumn("fault", fault).drop("earlier")
    ordered = judged.sortWithinPartitions("conversation", F.col("turn").asc_nulls_first(), "role", "text")
    # Inserted turns have nulls where the given rows may not.
    schema = T.StructType([*(T.StructField(f.name, f.dataType) for f in ordered.schema), T.StructField("edit", T.StringType()), T.StructField("new_role", T.StringType())])
    arrow = to_arrow_schema(schema)

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for name, turns in groupby(rows_of(batches), key=lambda r: r[0]):
            for edit, initial, row in cheapest_edits(((r[2] or "")[:1], r[4], r) for r in turns):
                old = row or (name, None, None, None, None)
                yield *old, edit, None if edit == DELETE else old[2] if edit == KEEP else ROLES[initial]

    return ordered.mapInArrow(lambda batches: in_batches(repaired(batches), arrow), schema)


def summarise_repairs(edits: DataFrame) -> DataFrame:
    """One row for each conversation of `repair_conversations`, which must come straight from there.

    `gaps` (turn numbers missing between the first and the last), the number of
    `blank`, `duplicate` and `truncated` rows, `illegal` (neighbouring rows whose
    roles don't follow each other), the edits' `cost`, `audit` (their letters)
    and `repaired_sha256` (of the repaired `role:text` lines).
    """
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = T.StructType([edits.schema["conversation"], *(T.StructField(c, T.LongType()) for c in counts), T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])
    costs = {KEEP: 0, REROLE: REROLE_COST, DELETE: DELETE_COST, INSERT: INSERT_COST}

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for name, rows in groupby(rows_of(batches), key=lambda r: r[0]):
            n, audit, digest, lines = dict.fromkeys(("blank", "duplicate", "truncated"), 0), [], hashlib.sha256(), 0
            illegal = cost = turns = 0
            first = last = before = None
            for _, turn, role, text, fault, edit, new_role in rows:
                audit.append(edit)
                cost += costs[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
                if fault:
                    n[fault] += 1
                if edit != INSERT:
                    initial = (" " if role is None else role)[:1]
                    illegal += before is not None and before + initial not in ("su", "ua", "au")
                    before = initial
                    if turn is not None and turn != last:
                        first, last, turns = turn if first is None else first, turn, turns + 1
                if new_role is not None:
                    digest.update(f"{chr(10) if lines else ''}{new_role}:{text or ''}".encode())
                    lines += 1
            gaps = 0 if first is None else last - first + 1 - turns
            yield name, gaps, n["blank"], n["duplicate"], n["truncated"], illegal, cost, "".join(audit), digest.hexdigest()

    arrow = to_arrow_schema(schema)
    return edits.mapInArrow(lambda batches: in_batches(summaries(batches), arrow), schema)
