"""Ledger and landing reports on small hand-built inputs with awkward rows."""

from __future__ import annotations

import datetime as dt

from lakeport.operators import landing, ledger
from lakeport.plans.ledger_store import LEDGER_SCHEMA

T0 = dt.datetime(2024, 1, 1)
ROOT = "file:///lake/landing"


def _row(run, seq, table, state, minutes, n_rows=None, kind="full", path=None, fmt="csv", bookmark=None):
    return (run, seq, 1, "dbo", table, kind, state, T0, T0 + dt.timedelta(minutes=minutes), n_rows,
            path, fmt if state != "queued" else None, None, bookmark, None)


def _ledger(spark, rows):
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def _dir(table, run):
    return f"{ROOT}/dbo/{table}/run={run}"


LEDGER = [
    _row("r1", 1, "a", "queued", 0),
    _row("r1", 2, "a", "loading", 1, path=_dir("a", "r1")),
    _row("r1", 3, "a", "loaded", 2, 10, path=_dir("a", "r1")),
    _row("r1", 3, "a", "loaded", 2, 10, path=_dir("a", "r1")),        # retried append: exact copy
    _row("r1", 4, "b", "loaded", 1, None, path=_dir("b", "r1")),      # no loading row, no row count; clock skew
    _row("r2", 5, "a", "loading", 5, path=_dir("a", "r2")),           # stopped run
    _row("r3", 6, "a", "loaded", 6, 3, kind="incremental", path=_dir("a", "r3"), bookmark="x"),
]


def test_latest_state_and_stats(spark):
    led = _ledger(spark, LEDGER)
    states = {(r.run_id, r.table_name): r.state for r in ledger.table_last_state(led).collect()}
    assert states == {("r1", "a"): "loaded", ("r1", "b"): "loaded", ("r2", "a"): "loading", ("r3", "a"): "loaded"}
    stats = {r.run_id: r for r in ledger.load_stats(led).collect()}
    assert (stats["r1"].tables_loaded, stats["r1"].n_rows, stats["r1"].succeeded) == (2, 10, True)
    assert (stats["r2"].tables_loading, stats["r2"].succeeded) == (1, False)
    assert [(r.run_id, r.table_name) for r in ledger.resume_plan(led).collect()] == [("r2", "a")]


def test_anomalies(spark):
    got = sorted((r.seq, r.issue, r.n_copies) for r in ledger.ledger_anomalies(_ledger(spark, LEDGER)).collect())
    assert got == [
        (3, "repeated", 2), (4, "late", None), (4, "loaded_without_loading", None),
        (4, "loaded_without_rows", None), (6, "loaded_without_loading", None),
    ]


def test_visibility_and_bookmarks(spark):
    led = _ledger(spark, LEDGER)
    vis = sorted((r.table_name, r.run_id) for r in ledger.published_view(led).collect())
    assert vis == [("a", "r1"), ("a", "r3"), ("b", "r1")]
    assert ledger.superseded_runs(led).count() == 0
    marks = {r.table_name: r.bookmark for r in ledger.bookmark_state(led).collect()}
    assert marks == {"a": "x", "b": None}


def _files(spark, rows):
    return spark.createDataFrame(rows, "path string, length bigint, modification_time timestamp_ntz")


FILES = [
    (f"{_dir('a', 'r1')}/part-00000-x.csv", 100, T0),
    (f"{_dir('a', 'r1')}/_SUCCESS", 0, T0),
    (f"{_dir('a', 'r1')}/.part-00000-x.csv.crc", 12, T0),
    (f"{_dir('a', 'r1')}/_temporary/0/part-00001-x.csv", 50, T0),
    (f"{_dir('a', 'r2')}/part-00000-y.csv", 70, T0),
    (f"{ROOT}/dbo/", 0, T0),
    (f"{ROOT}/_ledger/part-0.parquet", 5, T0),
    (f"{ROOT}/tmp/export.csv", 9, T0),
]


def test_inventory_and_orphans(spark):
    led, files = _ledger(spark, LEDGER), _files(spark, FILES)
    inv = {(r.table_name, r.run_id): (r.n_files, r.bytes) for r in landing.landing_inventory(files, led).collect()}
    assert inv == {("a", "r1"): (1, 100), ("b", "r1"): (0, 0), ("a", "r3"): (0, 0)}
    orphans = {r.path.rsplit("/", 1)[-1]: r.reason for r in landing.orphan_files(files, led, ROOT).collect()}
    assert orphans == {"part-00001-x.csv": "temporary", "part-00000-y.csv": "unpublished_run", "export.csv": "stray"}
    issues = sorted((r.table_name, r.run_id, r.issue) for r in landing.inventory_vs_ledger(files, led).collect())
    assert issues == [("a", "r3", "no_part_files"), ("a", "r3", "no_success_marker"), ("b", "r1", "no_success_marker")]


def test_storage_total_row_exists_without_files(spark):
    led, files = _ledger(spark, LEDGER), _files(spark, [])
    rows = landing.storage_by_schema(files, led).collect()
    assert [(r.level, r.n_files, r.bytes) for r in rows] == [("total", 0, 0)]


def test_command_line_runs_a_job(spark, sf0001, tmp_path):
    from lakeport.__main__ import job_names, main

    assert "load_stats" in job_names() and "full_load_csv" in job_names()
    out = str(tmp_path / "stats")
    assert main(["load_stats", sf0001, out]) == 0
    assert spark.read.parquet(out).count() == ledger.load_stats(spark.read.parquet(f"{sf0001}/load_ledger.parquet")).count()
