"""Loads, reruns and faults, plus the plans the copy path must have."""

from __future__ import annotations

import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeport.operators import ledger as L
from lakeport.operators import sinks
from lakeport.plans import loads
from lakeport.plans.ledger_store import Ledger
from lakeport.session import fresh_dir
from lakeport.sources.landed import read_published
from lakeport.sources.tables import DERBY_DRIVER, JdbcSource, Split, TableSource, derby_memory_url

RAW = ("dbo", "raw_src")


@pytest.fixture(scope="module")
def raw(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/raw_src.parquet")


def _spec(spark, df, fmt="csv"):
    return loads.LoadSpec(TableSource(spark, {RAW: df}), fresh_dir(spark, "t-load"), format=fmt)


def _fail(df):
    return df.where(F.raise_error(F.lit("made-up failure for the test")).isNull())


def _multiset(df):
    return Counter(df.collect())


def test_full_load_equals_source_in_both_formats(spark, raw):
    for fmt in ("csv", "parquet"):
        spec = _spec(spark, raw, fmt)
        result = loads.full_load(spark, spec, tables=[RAW])
        assert result.succeeded
        back = read_published(spark, spec.root, *RAW)
        assert back.schema == raw.schema
        assert _multiset(back) == _multiset(raw)
        states = [r.state for r in Ledger(spark, spec.root).read().orderBy("seq").collect()]
        assert states == ["queued", "loading", "loaded"]


def test_a_load_shuffles_nothing(spark, raw):
    # A shuffle would make one task, and so one file, of these few rows.
    spec = _spec(spark, spark.range(50, numPartitions=5).toDF("n"), "parquet")
    result = loads.full_load(spark, spec, tables=[RAW])
    assert len(spark.read.parquet(result.tables[0]["path"]).inputFiles()) == 5


def test_reload_replaces_and_failed_reload_keeps_previous(spark, raw):
    spec = _spec(spark, raw)
    loads.full_load(spark, spec, tables=[RAW])
    smaller = raw.where(~F.col("gender").eqNullSafe("Unknown"))
    spec.source = TableSource(spark, {RAW: _fail(smaller)})
    failed = loads.reload(spark, spec, tables=[RAW])
    assert failed.tables[0]["state"] == "errored"
    assert _multiset(read_published(spark, spec.root, *RAW)) == _multiset(raw)
    spec.source = TableSource(spark, {RAW: smaller})
    loads.reload(spark, spec, tables=[RAW])
    assert _multiset(read_published(spark, spec.root, *RAW)) == _multiset(smaller)
    # The first run's directory was written here and is superseded, so it is gone.
    assert L.superseded_runs(Ledger(spark, spec.root).read()).count() == 1


def test_resume_loads_only_missing_tables(spark, raw, sf0001):
    nation = spark.read.parquet(f"{sf0001}/nation.parquet")
    spec = loads.LoadSpec(TableSource(spark, {RAW: _fail(raw), ("tpch", "nation"): nation}),
                          fresh_dir(spark, "t-resume"))
    first = loads.full_load(spark, spec, tables=[RAW, ("tpch", "nation")])
    assert not first.succeeded
    spec.source = TableSource(spark, {RAW: raw, ("tpch", "nation"): nation})
    second = loads.resume(spark, spec, first.run_id)
    assert [t["table_name"] for t in second.tables] == ["raw_src"]
    att = {r.table_name: r.attempts for r in L.attempts_per_table(Ledger(spark, spec.root).read()).collect()}
    assert att == {"raw_src": 2, "nation": 1}
    assert _multiset(read_published(spark, spec.root, *RAW)) == _multiset(raw)


def test_incremental_adds_nothing_when_nothing_is_new(spark, raw):
    spec = _spec(spark, raw, "parquet")
    cut = F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")
    assert loads.incremental_load(spark, spec, *RAW, "src_dts", source_rows=raw.where(F.col("src_dts") <= cut))
    assert loads.incremental_load(spark, spec, *RAW, "src_dts", source_rows=raw)
    n = Ledger(spark, spec.root).read().count()
    assert loads.incremental_load(spark, spec, *RAW, "src_dts", source_rows=raw) is None
    assert Ledger(spark, spec.root).read().count() == n
    back = read_published(spark, spec.root, *RAW)
    assert _multiset(back) == _multiset(raw.where(F.col("src_dts").isNotNull()))


def test_incremental_window_is_pushed_to_the_scan(spark, sf0001):
    spec = loads.LoadSpec(TableSource(spark, {RAW: f"{sf0001}/raw_src.parquet"}), fresh_dir(spark, "t-push"))
    _, _, window = loads.new_rows(spec, Ledger(spark, spec.root), *RAW, "src_dts", since="2025-01-01")
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(src_dts), GreaterThan(src_dts" in plan


def test_jdbc_scan_does_not_depend_on_the_split(spark, raw):
    url = derby_memory_url(f"t_{uuid.uuid4().hex[:8]}")
    target = sinks.JdbcTarget(url, DERBY_DRIVER)
    sinks.append_table(raw, target, '"dbo"."raw_src"')
    source = JdbcSource(spark, url, DERBY_DRIVER)
    want = _multiset(raw)
    for n in (1, 8, 64):
        df = source.scan(*RAW, Split("empid", n))
        assert df.rdd.getNumPartitions() == n
        assert _multiset(df) == want


def test_seed_if_empty_seeds_once(spark, sf0001):
    nation = spark.read.parquet(f"{sf0001}/nation.parquet")
    target = sinks.JdbcTarget(derby_memory_url(f"t_{uuid.uuid4().hex[:8]}"), DERBY_DRIVER)
    assert sinks.seed_if_empty(nation.where("n_nationkey < 10"), target, '"tpch"."nation"') == 10
    assert sinks.seed_if_empty(nation, target, '"tpch"."nation"') == 0
    assert sinks.read_table(spark, target, '"tpch"."nation"').count() == 10


def test_full_load_from_a_database_by_rule(spark, raw):
    """Rules evaluated against the database's own catalog; the scan runs in ranges."""
    from lakeport.sources.selection import Rule, rules_frame

    url = derby_memory_url(f"t_{uuid.uuid4().hex[:8]}")
    target = sinks.JdbcTarget(url, DERBY_DRIVER)
    sinks.append_table(raw, target, '"dbo"."raw_src"')
    sinks.append_table(raw.limit(5), target, '"dbo"."raw_src_old"')
    source = JdbcSource(spark, url, DERBY_DRIVER)
    rules = rules_frame(spark, [Rule("dbo", "raw_src")])
    spec = loads.LoadSpec(source, fresh_dir(spark, "t-jdbc"), rules, split={RAW: Split("empid", 4)})
    result = loads.full_load(spark, spec)
    assert [(t["schema_name"], t["table_name"], t["state"]) for t in result.tables] == [("dbo", "raw_src", "loaded")]
    assert _multiset(read_published(spark, spec.root, *RAW)) == _multiset(raw)


def test_parquet_landing_has_column_statistics(spark, raw):
    import glob

    import pyarrow.parquet as pq

    spec = _spec(spark, raw, "parquet")
    result = loads.full_load(spark, spec, tables=[RAW])
    files = glob.glob(result.tables[0]["path"].replace("file:", "") + "/part-*.parquet")
    assert files
    meta = pq.ParquetFile(files[0]).metadata
    for i in range(meta.num_columns):
        stats = meta.row_group(0).column(i).statistics
        assert stats is not None and stats.has_min_max


def test_failed_atomic_append_leaves_table_unchanged(spark, raw):
    target = sinks.JdbcTarget(derby_memory_url(f"t_{uuid.uuid4().hex[:8]}"), DERBY_DRIVER)
    sinks.append_table(raw, target, '"dbo"."raw_src"', atomic=True)
    # The batch fails at its last rows, after earlier rows were sent.
    late = raw.withColumn("n", F.monotonically_increasing_id())
    top = late.agg(F.max("n")).first()[0]
    failing = late.where(F.when(F.col("n") == top, F.raise_error(F.lit("made-up failure"))).isNull()).drop("n")
    with pytest.raises(Exception):
        sinks.append_table(failing, target, '"dbo"."raw_src"', atomic=True)
    assert _multiset(sinks.read_table(spark, target, '"dbo"."raw_src"')) == _multiset(raw)


def test_atomic_append_writes_in_parallel_and_leaves_no_staging_table(spark, raw):
    target = sinks.JdbcTarget(derby_memory_url(f"t_{uuid.uuid4().hex[:8]}"), DERBY_DRIVER)
    tasks = spark.sparkContext.accumulator(0)

    def counted(rows):
        tasks.add(1)
        yield from rows

    sinks.append_table(raw.repartition(4).mapInArrow(counted, raw.schema), target, '"dbo"."raw_src"', atomic=True)
    assert tasks.value >= 4
    tables = JdbcSource(spark, target.url, DERBY_DRIVER).catalog().where("schema_name = 'dbo'")
    assert [r.table_name for r in tables.collect()] == ["raw_src"]


def test_clean_text_batches_commit_and_others_do_not(spark):
    # Made up for the test: batch b has a rejected line.
    rows = [("a", 1, 1, None), ("a", 2, 2, None), ("b", 1, 3, None), ("b", 2, None, "n: INT"), ("c", 1, 5, None)]
    conformed = spark.createDataFrame(rows, "batch_id string, line_no int, n int, reject_reason string")
    target = sinks.JdbcTarget(derby_memory_url(f"t_{uuid.uuid4().hex[:8]}"), DERBY_DRIVER)
    quarantine = fresh_dir(spark, "t-quarantine")
    sinks.load_text_batches(conformed, target, '"dbo"."typed"', quarantine, ["n"])
    assert sorted(r.n for r in sinks.read_table(spark, target, '"dbo"."typed"').collect()) == [1, 2, 5]
    assert [(r.batch_id, r.n_rejected) for r in spark.read.parquet(quarantine).collect()] == [("b", 1)]


def test_a_batch_that_the_database_refuses_leaves_its_neighbours(spark):
    # Made up for the test: the table takes no n above 9.
    rows = [("a", 1, 1, None), ("a", 2, 2, None), ("b", 1, 3, None), ("b", 2, 99, None), ("it's", 1, 5, None), (None, 1, 6, None)]
    conformed = spark.createDataFrame(rows, "batch_id string, line_no int, n int, reject_reason string").repartition(1)
    target = sinks.JdbcTarget(derby_memory_url(f"t_{uuid.uuid4().hex[:8]}"), DERBY_DRIVER)
    sinks.append_table(conformed.select("n").limit(0), target, '"dbo"."typed"')
    sinks.execute(spark, target, 'ALTER TABLE "dbo"."typed" ADD CONSTRAINT "small" CHECK ("n" < 10)')
    quarantine = fresh_dir(spark, "t-refused")
    sinks.load_text_batches(conformed, target, '"dbo"."typed"', quarantine, ["n"])
    assert sorted(r.n for r in sinks.read_table(spark, target, '"dbo"."typed"').collect()) == [1, 2, 5, 6]
    (refused,) = spark.read.parquet(quarantine).collect()
    assert (refused.batch_id, refused.n_rows) == ("b", 2) and "small" in refused.reject_reason


def test_resume_until_done_goes_on_while_tables_get_loaded(spark, sf0001):
    nation = spark.read.parquet(f"{sf0001}/nation.parquet")
    keys = [("tpch", f"t{i}") for i in range(3)]
    spec = loads.LoadSpec(TableSource(spark, {k: _fail(nation) for k in keys}), fresh_dir(spark, "t-until"))
    run = loads.full_load(spark, spec, tables=keys).run_id

    def mend(n):
        if n - 2 < len(keys):
            spec.source.tables[keys[n - 2]] = nation

    assert loads.resume_until_done(spark, spec, run, patience=1, before_attempt=mend) == 4
    run = loads.full_load(spark, loads.LoadSpec(TableSource(spark, {RAW: _fail(nation)}), spec.root), tables=[RAW]).run_id
    with pytest.raises(RuntimeError, match="loaded none of 1"):
        loads.resume_until_done(spark, spec, run, patience=2)


def test_file_inventory_counts_rows_per_file(spark, raw):
    from lakeport.sources.landed import file_inventory

    spec = _spec(spark, raw.repartition(3))
    spec.dialect = sinks.CsvDialect(max_records_per_file=500)
    loads.full_load(spark, spec, tables=[RAW])
    empty = loads.LoadSpec(TableSource(spark, {("dbo", "empty"): raw.limit(0)}), spec.root)
    loads.full_load(spark, empty, tables=[("dbo", "empty")])
    inv = file_inventory(spark, spec.root).collect()
    per_table = {}
    for r in inv:
        per_table.setdefault(r.table_name, []).append(r.n_rows)
    assert sum(per_table["raw_src"]) == raw.count()
    assert max(per_table["raw_src"]) <= 500
    assert per_table["empty"] == [0]


def test_jdbc_scan_with_balanced_boundaries(spark, raw):
    from lakeport.operators.checks import balanced_splits

    url = derby_memory_url(f"t_{uuid.uuid4().hex[:8]}")
    sinks.append_table(raw, sinks.JdbcTarget(url, DERBY_DRIVER), '"dbo"."raw_src"')
    cuts = tuple(r.boundary for r in balanced_splits(raw, "empid", 8).collect())
    df = JdbcSource(spark, url, DERBY_DRIVER).scan(*RAW, Split("empid", boundaries=cuts))
    assert df.rdd.getNumPartitions() == len(set(cuts)) + 1
    assert _multiset(df) == _multiset(raw)


def test_jdbc_scan_cuts_a_hot_value_by_a_second_column(spark, raw):
    from lakeport.operators.checks import balanced_splits, hot_keys

    url = derby_memory_url(f"t_{uuid.uuid4().hex[:8]}")
    sinks.append_table(raw, sinks.JdbcTarget(url, DERBY_DRIVER), '"dbo"."raw_src"')
    cuts = tuple(r.boundary for r in balanced_splits(raw, "empid", 8).collect())
    hot = tuple(r.empid for r in hot_keys(raw, "empid", 0.05).collect())
    assert hot
    split = Split("empid", boundaries=cuts, hot_values=hot, hot_column="age", hot_parts=4)
    df = JdbcSource(spark, url, DERBY_DRIVER).scan(*RAW, split)
    assert df.rdd.getNumPartitions() == len(set(cuts)) + 1 + 4 * len(hot)
    assert _multiset(df) == _multiset(raw)
    per_part = df.withColumn("p", F.spark_partition_id()).where(F.col("empid").isin(*hot))
    assert per_part.select("p").distinct().count() > 1


def test_incremental_window_is_pushed_into_the_database(spark, raw):
    url = derby_memory_url(f"t_{uuid.uuid4().hex[:8]}")
    sinks.append_table(raw, sinks.JdbcTarget(url, DERBY_DRIVER), '"dbo"."raw_src"')
    spec = loads.LoadSpec(JdbcSource(spark, url, DERBY_DRIVER), fresh_dir(spark, "t-jdbc-push"), split={RAW: Split("empid", 4)})
    low = F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")
    _, _, window = loads.new_rows(spec, Ledger(spark, spec.root), *RAW, "src_dts", since="2025-01-01 00:00:00")
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(src_dts" in plan and "PushedFilters" in plan
    assert _multiset(window) == _multiset(raw.where(F.col("src_dts") > low))


def test_reload_uses_ranges_from_the_previous_landing(spark, raw):
    url = derby_memory_url(f"t_{uuid.uuid4().hex[:8]}")
    sinks.append_table(raw, sinks.JdbcTarget(url, DERBY_DRIVER), '"dbo"."raw_src"')
    source = JdbcSource(spark, url, DERBY_DRIVER)
    spec = loads.LoadSpec(source, fresh_dir(spark, "t-balanced"), split={RAW: Split("empid", 4)})
    assert loads.split_from_landing(spark, spec.root, *RAW, "empid") is None
    loads.full_load(spark, spec, tables=[RAW])
    split = loads.split_from_landing(spark, spec.root, *RAW, "empid", 16, hot_column="age", hot_parts=2)
    assert split.boundaries and split.hot_values
    spec.split = {RAW: split}
    loads.reload(spark, spec, tables=[RAW])
    assert _multiset(read_published(spark, spec.root, *RAW)) == _multiset(raw)


def test_start_picks_first_start_reload_or_resume(spark, raw, sf0001):
    from lakeport.sources.selection import Rule, rules_frame

    nation = spark.read.parquet(f"{sf0001}/nation.parquet")
    rules = rules_frame(spark, [Rule("dbo", "raw_src", rule_id="1"), Rule("tpch", "nation", rule_id="2")])
    spec = loads.LoadSpec(TableSource(spark, {RAW: raw, ("tpch", "nation"): _fail(nation)}),
                          fresh_dir(spark, "t-start"), rules)
    mode, first = loads.start(spark, spec)
    assert mode == "start-replication" and not first.succeeded
    # An errored table still finishes the run, so the next start reloads it.
    spec.source = TableSource(spark, {RAW: raw, ("tpch", "nation"): nation})
    mode, second = loads.start(spark, spec)
    assert mode == "reload-target" and second.succeeded
    # A run left with a table in loading is resumed under the same run id.
    stopped = loads.new_run_id()
    Ledger(spark, spec.root).append([
        dict(run_id=stopped, mapping_id=1, schema_name="tpch", table_name="nation", kind="full", state="loading",
             run_started_at=second.tables[0]["run_started_at"])])
    with loads.marked_running(spark, spec.root, stopped):
        assert loads.start(spark, spec) == ("none", None)
    mode, third = loads.start(spark, spec)
    assert mode == "resume-processing" and third.run_id == stopped and third.succeeded
