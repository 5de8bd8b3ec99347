"""Late rows, renewed periods, loads taken back and tables published as one, on small made-up rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeport.jobs import incremental_all_tables
from lakeport.plans import corrections, loads
from lakeport.plans.ledger_store import LEDGER_SCHEMA, Ledger
from lakeport.session import fresh_dir
from lakeport.sources.landed import read_published, read_together
from lakeport.sources.tables import TableSource

T = ("dbo", "visits")


def _rows(spark, rows):
    return spark.createDataFrame([(k, dt.datetime(2025, 1, day) if day else None) for k, day in rows], "k int, at timestamp_ntz").coalesce(1)


def _spec(spark, rows, table=T):
    return loads.LoadSpec(TableSource(spark, {table: rows}), fresh_dir(spark, "t-corrections"), format="parquet")


def _seen(spark, spec):
    return Counter((r.k, r.at.day if r.at else None) for r in read_published(spark, spec.root, *T).collect())


def test_late_rows_are_landed_once(spark):
    spec = _spec(spark, _rows(spark, [(1, 2), (2, 10), (3, 20), (3, 20), (4, None)]))
    loads.full_load(spark, spec, tables=[T])
    # Late: another copy of 3, a row within the ten days, and one before them, which is not looked for.
    spec.source = TableSource(spark, {T: _rows(spark, [(1, 2), (2, 10), (3, 20), (3, 20), (3, 20), (5, 15), (6, 5), (7, 25), (8, None)])})
    done = corrections.catch_up(spark, spec, *T, "at", dt.timedelta(days=10))
    assert (done["state"], done["n_rows"]) == ("loaded", 3)
    assert _seen(spark, spec) == Counter({(1, 2): 1, (2, 10): 1, (3, 20): 3, (4, None): 1, (5, 15): 1, (7, 25): 1})
    before = Ledger(spark, spec.root).rows().count()
    assert corrections.catch_up(spark, spec, *T, "at", dt.timedelta(days=10)) is None
    assert Ledger(spark, spec.root).rows().count() == before


def test_a_load_taken_back_uncovers_the_ones_before(spark):
    spec = _spec(spark, _rows(spark, [(1, 2)]))
    first = loads.full_load(spark, spec, tables=[T])
    with pytest.raises(ValueError, match="no load before"):
        corrections.take_back(spark, spec.root, *T, first.run_id)
    spec.source = TableSource(spark, {T: _rows(spark, [(9, 20)])})
    bad = loads.reload(spark, spec, tables=[T], remove_superseded=False)
    later = loads.incremental_load(spark, spec, *T, "at", source_rows=_rows(spark, [(10, 21)]))
    assert corrections.take_back(spark, spec.root, *T, bad.run_id) == [bad.run_id, later["run_id"]]
    assert _seen(spark, spec) == Counter({(1, 2): 1})
    assert Ledger(spark, spec.root).rows().where((F.col("run_id") == bad.run_id) & (F.col("state") == "loaded")).count() == 1
    loads.incremental_load(spark, spec, *T, "at", source_rows=_rows(spark, [(1, 2), (3, 5)]))
    assert _seen(spark, spec) == Counter({(1, 2): 1, (3, 5): 1})


def test_a_period_is_replaced_whole_or_not_at_all(spark):
    spec = _spec(spark, _rows(spark, [(1, 2), (2, 10), (3, 11), (4, 20), (5, None)]))
    loads.full_load(spark, spec, tables=[T])
    period = dt.datetime(2025, 1, 10), dt.datetime(2025, 1, 20)
    changed = _rows(spark, [(20, 10), (40, 20)])
    spec.source = TableSource(spark, {T: changed.where(F.raise_error(F.lit("made-up failure for the test")).isNull())})
    old = _seen(spark, spec)
    with pytest.raises(RuntimeError):
        corrections.backfill(spark, spec, *T, "at", *period)
    assert _seen(spark, spec) == old
    spec.source = TableSource(spark, {T: changed})
    for _ in range(2):
        corrections.backfill(spark, spec, *T, "at", *period)
        assert _seen(spark, spec) == Counter({(1, 2): 1, (20, 10): 1, (4, 20): 1, (5, None): 1})


def test_tables_are_published_together_or_not_at_all(spark):
    unit = [T, ("dbo", "people")]
    spec = _spec(spark, None)
    fails = F.raise_error(F.lit("made-up failure for the test")).isNull()
    for k, bad, want in ((1, False, 1), (2, True, 1), (3, False, 3)):
        rows = _rows(spark, [(k, 1)])
        spec.source = TableSource(spark, {unit[0]: rows, unit[1]: rows.where(fails) if bad else rows})
        assert corrections.load_together(spark, spec, unit).succeeded != bad
        assert [df.first().k for df in read_together(spark, spec.root, unit)] == [want, want]


def test_a_table_that_cannot_be_read_leaves_its_error_in_the_ledger(spark):
    at = dt.datetime(2025, 1, 1)
    row = dict(run_id="r", seq=1, schema_name="dbo", table_name="gone", kind="incremental", state="loaded", run_started_at=at, recorded_at=at, n_rows=1, path="/p", format="csv", bookmark="2025-01-01")
    history = spark.createDataFrame([tuple(row.get(f.name) for f in LEDGER_SCHEMA)], LEDGER_SCHEMA)
    catalog = spark.createDataFrame([("dbo", "gone", "BASE TABLE")], "schema_name string, table_name string, table_type string")
    root = fresh_dir(spark, "t-corrections")
    done = incremental_all_tables(spark, TableSource(spark, {}), history, catalog, root, {("dbo", "gone"): "at"})
    assert [r.state for r in done.collect()] == ["errored"]
    assert "gone" in Ledger(spark, root).rows().where("state = 'errored'").first().error
