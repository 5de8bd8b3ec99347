"""Correct what is landed: catch late rows, renew a period, take a load back, publish tables as one.

Each job ends in one write to the ledger, so readers see a table, or a unit of
tables, as it was or as it is meant to be, and nothing between.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from lakeport.operators import checks
from lakeport.plans.ledger_store import Ledger, now
from lakeport.plans.loads import (
    LoadSpec,
    RunResult,
    append_increment,
    bookmark_text,
    current_bookmark,
    full_load,
    load_table,
    marked_running,
    new_run_id,
)
from lakeport.sources.landed import read_loads, visible_loads


def _publish(ledger: Ledger, done: list[dict]) -> bool:
    """Write the held ledger rows at once; if any load failed, none of them is published."""
    failed = [f"{d['schema_name']}.{d['table_name']}" for d in done if d["state"] != "loaded"]
    if failed:
        ledger.append([{**d, "state": "errored", "error": f"not published, as {', '.join(failed)} failed"} for d in done if d["state"] == "loaded"])
    ledger.flush()
    return not failed


def load_together(spark: SparkSession, spec: LoadSpec, tables: list[tuple[str, str]]) -> RunResult:
    """Load related tables in full and publish all of them at once, or none if one fails.

    Read them with ``landed.read_together``, which looks at the ledger once.
    """
    ledger = Ledger(spark, spec.root)
    ledger.hold()
    result = full_load(spark, spec, tables, ledger=ledger)
    if _publish(ledger, result.tables):
        return result
    return RunResult(result.run_id, [{**t, "state": "errored"} for t in result.tables])


def catch_up(spark: SparkSession, spec: LoadSpec, schema_name: str, table_name: str, column: str,
             lookback: dt.timedelta) -> dict | None:
    """Land new rows and those that reached the source late, up to ``lookback`` below the bookmark.

    Rows of that window are compared with the landed ones as whole rows, and as
    many copies of each are landed as are missing, so a second run lands
    nothing.  Only the window is read, on both sides.  Rows without a value in
    ``column`` are left to full loads.  Returns the load, or None if no row was
    missing.
    """
    ledger = Ledger(spark, spec.root)
    source = spec.source.scan(schema_name, table_name, spec.split_for(schema_name, table_name))
    kind = source.schema[column].dataType
    mark = current_bookmark(spec, ledger, schema_name, table_name, column)
    window = F.col(column).isNotNull()
    if mark is not None:
        window = window & (F.col(column) > (F.lit(mark).cast(kind) - F.lit(lookback)).cast(kind))
    loads = visible_loads(ledger.read(), schema_name, table_name)
    rows = source.where(window)
    if loads:
        rows = checks.missing_rows(checks.row_counts(rows, read_loads(spark, loads, dialect=spec.dialect).where(window)))
    high = bookmark_text(rows.agg(F.max(column)).first()[0])
    if high is None:
        return None
    # Rows that arrive from here on are left to the next run.
    return append_increment(spark, spec, schema_name, table_name, rows.where(F.col(column) <= F.lit(high).cast(kind)), bookmark=high)


def backfill(spark: SparkSession, spec: LoadSpec, schema_name: str, table_name: str, column: str,
             start: dt.datetime, end: dt.datetime) -> RunResult:
    """Load the rows with ``start <= column < end`` again, in place of the landed ones of that period.

    The source is asked for the period only.  All other landed rows, also those
    without a value in ``column``, are copied from the landing to a new full
    load; the period's rows follow as an increment.  Both are published at once.
    """
    ledger = Ledger(spark, spec.root)
    loads = visible_loads(ledger.read(), schema_name, table_name)
    inside = (F.col(column) >= F.lit(start)) & (F.col(column) < F.lit(end))
    others = read_loads(spark, loads, dialect=spec.dialect).where(~F.coalesce(inside, F.lit(False)))
    renewed = spec.source.scan(schema_name, table_name, spec.split_for(schema_name, table_name)).where(inside)
    run_id, started = new_run_id(), now()
    ledger.hold()
    with marked_running(spark, spec.root, run_id):
        done = [load_table(replace(spec, stamp_column=None), ledger, run_id, started, schema_name, table_name, rows=others)]
        done.append(load_table(spec, ledger, f"{run_id}-period", started, schema_name, table_name, "incremental", rows=renewed))
        if not _publish(ledger, done):
            raise RuntimeError("; ".join(str(d["error"]) for d in done if d["state"] != "loaded"))
    return RunResult(run_id, done)


def take_back(spark: SparkSession, root: str, schema_name: str, table_name: str, run_id: str) -> list[str]:
    """Take back a visible load and the increments after it; readers see the loads before it again.

    The ledger keeps its rows and gets one more for each load that is taken
    back, whose runs are returned.  Later increments go on from the bookmark of what is visible then.
    Raises, and changes nothing, if no earlier load is left or its files were
    removed; reload with ``remove_superseded=False`` to keep them.
    """
    ledger = Ledger(spark, root)
    rows = ledger.read()
    loads = visible_loads(rows, schema_name, table_name)
    at = next((i for i, load in enumerate(loads) if load["run_id"] == run_id), None)
    if at is None:
        raise ValueError(f"run {run_id} is no visible load of {schema_name}.{table_name}")
    bad = loads[at:]
    before = visible_loads(rows.where(~F.col("path").isin([load["path"] for load in bad]) | F.col("path").isNull()), schema_name, table_name)
    if not before:
        raise ValueError(f"{schema_name}.{table_name} has no load before run {run_id}")
    for load in before:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(load["path"])
        if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
            raise ValueError(f"the files of run {load['run_id']} were removed")
    taken = rows.where((F.col("state") == "loaded") & F.col("path").isin([load["path"] for load in bad])).drop("seq", "recorded_at").distinct()
    ledger.append([{**r.asDict(), "state": "errored", "error": "taken back"} for r in taken.collect()])
    return [load["run_id"] for load in bad]
