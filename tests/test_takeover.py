"""Runs that are taken over, bookmarks over all kinds of loads, merging and mending of landings."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pytest

from lakeport.operators import checks
from lakeport.plans import loads
from lakeport.plans.ledger_store import Ledger
from lakeport.session import fresh_dir
from lakeport.sources.landed import read_published, visible_loads
from lakeport.sources.tables import TableSource

T = ("dbo", "t")


def spec_of(spark, rows, **options):
    return loads.LoadSpec(TableSource(spark, {T: rows}), fresh_dir(spark, "takeover"), format="parquet", bookmarks={T: "id"}, **options)


def landed(spark, spec):
    return sorted(tuple(r) for r in read_published(spark, spec.root, *T).collect())


def numbers(spark, a, b, word="x"):
    return spark.createDataFrame([(i, word) for i in range(a, b)], "id long, word string")


@pytest.mark.parametrize("kind", ["full", "incremental"])
def test_an_overtaken_process_publishes_nothing(spark, kind):
    spec = spec_of(spark, numbers(spark, 0, 5))
    if kind == "incremental":
        loads.full_load(spark, spec, tables=[T])
    new = replace(spec, source=TableSource(spark, {T: numbers(spark, 0, 8)}))

    class Slow(TableSource):
        """While this process scans, another one takes its run over and finishes it."""

        def scan(self, *name):
            assert loads.resume(spark, new, "slow").succeeded
            return numbers(spark, 100, 200)

    ledger = Ledger(spark, spec.root)
    slow = replace(spec, source=Slow(spark, {}))
    started = loads.now()
    ledger.append([dict(run_id="slow", mapping_id=1, schema_name=T[0], table_name=T[1], kind=kind, state="queued", run_started_at=started)])
    with loads.marked_running(spark, spec.root, "slow"):
        done = loads.load_table(slow, ledger, "slow", started, *T, kind)
    assert done["state"] == "loaded"  # as far as the slow process can tell
    assert landed(spark, spec) == [(i, "x") for i in range(8)]


def test_two_processes_cannot_take_the_same_attempt(spark):
    root = fresh_dir(spark, "marks")
    with loads.marked_running(spark, root, "run", 2):
        assert loads.is_running(spark, root, "run")
        with pytest.raises(loads.RunTaken), loads.marked_running(spark, root, "run", 2):
            pass
    assert not loads.is_running(spark, root, "run")


def test_increments_go_on_after_loads_without_a_bookmark(spark):
    spec = spec_of(spark, numbers(spark, 0, 9))
    loads.full_load(spark, spec, tables=[T])
    loads.append_increment(spark, spec, *T, numbers(spark, 9, 20))  # as a stream lands it
    spec.source = TableSource(spark, {T: numbers(spark, 0, 30)})
    assert loads.incremental_load(spark, spec, *T, "id")["n_rows"] == 10
    assert landed(spark, spec) == [(i, "x") for i in range(30)]
    assert loads.incremental_load(spark, spec, *T, "id") is None


def test_merged_loads_are_read_from_one_file_and_carry_the_bookmark(spark):
    spec = spec_of(spark, numbers(spark, 0, 10))
    loads.full_load(spark, spec, tables=[T])
    for n in (12, 15, 15, 19):
        loads.incremental_load(spark, spec, *T, "id", source_rows=numbers(spark, 0, n))
    assert loads.compact(spark, spec, *T)["n_rows"] == 19
    (load,) = visible_loads(Ledger(spark, spec.root).read(), *T)
    assert load["bookmark"] == "18" and len(spark.read.parquet(load["path"]).inputFiles()) == 1
    assert loads.incremental_load(spark, spec, *T, "id", source_rows=numbers(spark, 0, 21))["n_rows"] == 2
    assert landed(spark, spec) == [(i, "x") for i in range(21)]


def test_merging_gives_way_to_another_load(spark, monkeypatch):
    spec = spec_of(spark, numbers(spark, 0, 10))
    loads.full_load(spark, spec, tables=[T])
    write = loads.write_with_schema

    def slow_write(*args):
        write(*args)
        monkeypatch.setattr(loads, "write_with_schema", write)
        loads.append_increment(spark, spec, *T, numbers(spark, 10, 12))

    monkeypatch.setattr(loads, "write_with_schema", slow_write)
    assert loads.compact(spark, spec, *T)["state"] == "errored"
    assert landed(spark, spec) == [(i, "x") for i in range(12)]


@pytest.mark.parametrize("per_task", [1 << 16, 3])
def test_a_copy_is_mended_row_by_row(spark, monkeypatch, per_task):
    monkeypatch.setattr(checks, "COPIES_PER_TASK", per_task)
    schema = "id long, word string"
    source = [(1, "a")] * 10 + [(None, None)] * 2 + [(2, " b"), (3, "c")]
    copy = [(1, "a")] * 4 + [(None, None)] * 5 + [(2, "b"), (3, "c")]
    spec = spec_of(spark, spark.createDataFrame(source, schema))
    loads.full_load(spark, replace(spec, source=TableSource(spark, {T: spark.createDataFrame(copy, schema)})), tables=[T])
    assert loads.repair(spark, spec, *T)
    assert Counter(map(tuple, read_published(spark, spec.root, *T).collect())) == Counter(source)
    assert [r["n_rows"] for r in visible_loads(Ledger(spark, spec.root).read(), *T)] == [7, 7]
    n = Ledger(spark, spec.root).read().count()
    assert loads.repair(spark, spec, *T) is None
    assert Ledger(spark, spec.root).read().count() == n


def test_mending_compares_the_tables_once_before_and_once_after(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(rows):
        for row in rows:
            read.add(1)
            yield row

    rows = numbers(spark, 0, 50)
    source = spark.createDataFrame(rows.rdd.mapPartitions(counted), rows.schema)
    spec = spec_of(spark, source)
    loads.full_load(spark, replace(spec, source=TableSource(spark, {T: numbers(spark, 10, 60)})), tables=[T])
    assert loads.repair(spark, spec, *T)
    assert read.value == 100
    assert landed(spark, spec) == [(i, "x") for i in range(50)]


def test_rows_can_carry_the_time_of_their_load(spark):
    spec = spec_of(spark, numbers(spark, 0, 3), stamp_column="loaded_at")
    loads.full_load(spark, spec, tables=[T])
    (at,) = {r.loaded_at for r in read_published(spark, spec.root, *T).collect()}
    assert at == Ledger(spark, spec.root).read().first()["run_started_at"].replace(microsecond=0)
