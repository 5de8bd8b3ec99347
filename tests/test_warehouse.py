"""Warehouse loads bind columns by name and follow schema changes."""

from __future__ import annotations

import uuid

import pytest

from lakeport.operators.schema import SchemaConflict
from lakeport.plans import loads, warehouse
from lakeport.session import fresh_dir


def test_reordered_added_and_dropped_columns(spark):
    work, target = fresh_dir(spark, "warehouse"), f"t_{uuid.uuid4().hex[:8]}"
    steps = [("one", "a int, b int", (1, 2)), ("two", "b int, a int", (2, 1)), ("three", "a int, c string", (1, "x"))]
    for name, schema, row in steps:
        spec = loads.LoadSpec(source=None, root=f"{work}/{name}", format="parquet")
        loads.append_increment(spark, spec, "dbo", "t", spark.createDataFrame([row], schema))
        warehouse.load_warehouse(spark, f"{work}/{name}", "dbo", "t", target, f"{work}/table")
    rows = {tuple(r) for r in spark.table(target).select("a", "b", "c").collect()}
    assert rows == {(1, 2, None), (1, None, "x")} and spark.table(target).count() == 3


def load(spark, work, target, schema, rows, mode="append"):
    spec = loads.LoadSpec(source=None, root=f"{work}/{uuid.uuid4().hex}", format="parquet")
    loads.append_increment(spark, spec, "dbo", "t", spark.createDataFrame(rows, schema))
    return warehouse.load_warehouse(spark, spec.root, "dbo", "t", target, f"{work}/table", mode)


def test_widened_columns_survive_appends_and_replacements(spark):
    work, target, big = fresh_dir(spark, "warehouse"), f"t_{uuid.uuid4().hex[:8]}", 1 << 40
    before = load(spark, work, target, "a int, b float", [(1, 0.5)])
    assert sorted(map(tuple, load(spark, work, target, "a long, b double", [(big, 0.1)]).collect())) == [(1, 0.5), (big, 0.1)]
    assert [tuple(r) for r in before.collect()] == [(1, 0.5)]  # a reader that began earlier
    assert load(spark, work, target, "a int", [(2,)]).where("b is null").count() == 1  # narrower rows fit
    replaced = load(spark, work, target, "a int", [(3,)], "overwrite")
    assert [tuple(r) for r in replaced.collect()] == [(3, None)]
    assert replaced.schema["a"].dataType.typeName() == "long"
    assert replaced.schema["b"].metadata == {"comment": "deprecated"}
    assert load(spark, work, target, "b double, a int", [(0.2, 4)]).schema["b"].metadata == {}


def test_other_type_changes_are_refused_and_change_nothing(spark):
    work, target = fresh_dir(spark, "warehouse"), f"t_{uuid.uuid4().hex[:8]}"
    load(spark, work, target, "a int", [(1,)])
    with pytest.raises(SchemaConflict):
        load(spark, work, target, "a string", [("x",)], "overwrite")
    assert [tuple(r) for r in spark.table(target).collect()] == [(1,)]
