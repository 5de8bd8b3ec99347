"""Schema evolution: added, widened, deprecated columns and conflicts."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import types as T

from lakeport.operators import schema as S
from lakeport.plans.ledger_store import LEDGER_SCHEMA


def _schema_json(cols):
    return json.dumps({"type": "struct", "fields": [
        {"name": n, "type": t, "nullable": True, "metadata": {}} for n, t in cols]})


def _ledger(spark, loads):
    rows = []
    for seq, (run, cols) in enumerate(loads, start=1):
        rows.append((run, seq, 1, "dbo", "t", "full", "loaded", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1),
                     10, f"/x/{run}", "csv", _schema_json(cols), None, None))
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def _walk(loads):
    """Plain Python statement of the rules, for comparison."""
    cur, first, last, name, conflicts, order = {}, {}, {}, {}, {}, []
    for seq, (_, cols) in enumerate(loads, start=1):
        for n, t in cols:
            k = n.lower()
            if k not in cur:
                cur[k], first[k], name[k], conflicts[k] = t, seq, n, False
                order.append(k)
            elif t != cur[k]:
                if S.widens(cur[k], t):
                    cur[k] = t
                else:
                    conflicts[k] = True
            last[k] = seq
    newest = len(loads)
    return {name[k]: (i + 1, cur[k], first[k], last[k], last[k] < newest, conflicts[k])
            for i, k in enumerate(order)}


LOADS = [
    ("r1", [("ID", "integer"), ("amount", "float"), ("name", "string")]),
    ("r2", [("id", "long"), ("amount", "double"), ("name", "integer"), ("extra", "date")]),
    ("r3", [("Id", "short"), ("amount", "double"), ("extra", "date")]),
]


def test_evolve_schema_matches_plain_walk(spark):
    got = {r.column_name: (r.position, r.data_type, r.first_seq, r.last_seq, r.deprecated, r.conflict)
           for r in S.evolve_schema(_ledger(spark, LOADS)).collect()}
    assert got == _walk(LOADS)


def test_schema_conflicts_lists_first_occurrence(spark):
    got = sorted((r.column_name, r.from_type, r.to_type, r.seq)
                 for r in S.schema_conflicts(_ledger(spark, LOADS)).collect())
    assert got == [("ID", "long", "short", 3), ("name", "string", "integer", 2)]


def test_evolve_union_widens_and_marks_deprecated(spark):
    a = spark.createDataFrame([(1, 2.0)], "k int, gone double")
    b = spark.createDataFrame([(2, "x")], "k bigint, new string")
    out = S.evolve_union([a, b])
    assert out.schema["k"].dataType == T.LongType()
    assert out.schema["gone"].metadata.get("deprecated") is True
    assert sorted(out.collect()) == [(1, 2.0, None), (2, None, "x")]


def test_evolve_union_refuses_other_changes(spark):
    a = spark.createDataFrame([(1,)], "k bigint")
    b = spark.createDataFrame([("1",)], "k string")
    with pytest.raises(S.SchemaConflict):
        S.evolve_union([a, b])
