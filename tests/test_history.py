"""Row histories, forecasts and mapping files on small made-up tables."""

from __future__ import annotations

import datetime as dt

from lakeport.operators import ledger
from lakeport.operators.history import row_history
from lakeport.plans.ledger_store import LEDGER_SCHEMA
from lakeport.session import fresh_dir
from lakeport.sources.selection import check_mapping_files


def test_history_of_rows(spark):
    day = [dt.datetime(2025, 1, d) for d in range(1, 6)]
    loads = {"stays": [0, 1, 2, 3, 4], "goes": [0, 1], "returns": [0, 2, 3], None: [4], "twice": [1, 1]}
    rows = [(name, 1 if name else None, day[i]) for name, seen in loads.items() for i in seen]
    got = row_history(spark.createDataFrame(rows, "name string, n int, at timestamp_ntz"), "at").collect()
    assert {(r.name, r.valid_from, r.valid_to) for r in got} == {
        ("stays", day[0], None), ("goes", day[0], day[2]), ("returns", day[0], day[1]), ("returns", day[2], day[4]),
        (None, day[4], None), ("twice", day[1], day[2])}
    assert len(got) == 6
    assert row_history(spark.createDataFrame([], "name string, at timestamp_ntz"), "at").count() == 0


def test_forecasts(spark):
    sizes = {"grows": [10, 20, 30], "shrinks": [50, 10], "once": [7], "unknown": [None]}
    rows = [{"run_id": f"{t}{i}", "seq": 10 * i, "schema_name": "s", "table_name": t, "kind": "full", "state": "loaded", "n_rows": n}
            for t, ns in sizes.items() for i, n in enumerate(ns)]
    df = spark.createDataFrame([tuple(r.get(f.name) for f in LEDGER_SCHEMA) for r in rows], LEDGER_SCHEMA)
    got = {r.table_name: (r.n_loads, r.last_n_rows, round(r.next_n_rows, 6)) for r in ledger.table_size_forecast(df.unionAll(df)).collect()}
    assert got == {"grows": (3, 30, 40.0), "shrinks": (2, 10, 0.0), "once": (1, 7, 7.0)}


def test_broken_mapping_files_stop_no_other(spark):
    folder = fresh_dir(spark, "mapping-files")
    rule = '{"rule-type": "selection", "rule-id": "1", "rule-name": "1", "rule-action": "include",\n "object-locator": {"table-name": "%s", "schema-name": "dbo"}}'
    files = {"one": '{"rules": [' + rule % "a%" + "]}", "none": '{"rules": []}', "cut": '{"rules": [' + rule % "a", "other": "[1, 2]", "empty": ""}
    for name, text in files.items():
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(f"{folder}/{name}")
    catalog = spark.createDataFrame([(1, "dbo", "a1", "BASE TABLE"), (2, "dbo", "A2", "BASE TABLE"), (3, "dbo", "b", "BASE TABLE")],
                                    "object_id long, schema_name string, table_name string, table_type string")
    got = sorted((r.n_rules if r.n_rules is not None else -1, r.reason, r.n_tables) for r in check_mapping_files(spark, f"{folder}/*", catalog).collect())
    assert got == [(-1, "unreadable", 0)] * 3 + [(0, "no_include", 0), (1, None, 2)]
