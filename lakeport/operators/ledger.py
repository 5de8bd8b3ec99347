"""Analytics over the load ledger.

The ledger has one row per change of a table's load state.  Its rows are
appended by the loader and may be appended twice by a retried commit, so every
report first drops exact repeats.  A table's state in a run is the state of
its row with the greatest ``seq``; ``recorded_at`` never decides order, since
clocks are skewed.

All reports are group-bys with map-side partial aggregation (``max_by``,
``count_if``), so a run or table holding a large share of the ledger does not
end up in one task.  Joins back to per-table aggregates are left to AQE, which
broadcasts the aggregate only when its runtime size is small and otherwise
splits skewed partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TABLE = ["schema_name", "table_name"]
RUN_TABLE = ["run_id", "schema_name", "table_name"]

LEDGER_COLUMNS = [
    "run_id", "seq", "mapping_id", "schema_name", "table_name", "kind", "state",
    "run_started_at", "recorded_at", "n_rows", "path", "format", "schema_json",
    "bookmark", "error",
]


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, as a double, for zone-less timestamps."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(1e6)


def dedup(ledger: DataFrame) -> DataFrame:
    """Drop rows equal in every column (retried appends); keep all others."""
    return ledger.dropDuplicates()


def table_last_state(ledger: DataFrame) -> DataFrame:
    """Per run and table: state, recorded_at and n_rows of its latest row."""
    last = F.max_by(F.struct("state", "recorded_at", "n_rows"), "seq")
    return (
        dedup(ledger)
        .groupBy(*RUN_TABLE)
        .agg(last.alias("l"))
        .select(*RUN_TABLE, "l.state", "l.recorded_at", "l.n_rows")
    )


def per_run_table_attempts(ledger: DataFrame) -> DataFrame:
    """One row per run and table with its latest state and run-level inputs."""
    return (
        dedup(ledger)
        .groupBy(*RUN_TABLE)
        .agg(
            F.max_by(F.struct("state", "n_rows", "mapping_id", "kind"), "seq").alias("l"),
            F.max("seq").alias("last_seq"),
            F.min("run_started_at").alias("run_started_at"),
            F.max("recorded_at").alias("max_recorded_at"),
            F.count_if(F.col("state") == "loading").alias("attempts"),
        )
        .select(
            *RUN_TABLE,
            F.col("l.state").alias("state"),
            F.col("l.n_rows").alias("n_rows"),
            F.col("l.mapping_id").alias("mapping_id"),
            F.col("l.kind").alias("kind"),
            "last_seq", "run_started_at", "max_recorded_at", "attempts",
        )
    )


def attempts_per_table(ledger: DataFrame) -> DataFrame:
    """Per run and table: loading attempts, final state and its row count."""
    t = per_run_table_attempts(ledger)
    return t.select(
        *RUN_TABLE,
        F.col("attempts").cast("bigint").alias("attempts"),
        F.col("state").alias("final_state"),
        F.when(F.col("state") == "loaded", F.col("n_rows")).alias("n_rows"),
    )


def per_run_table_state(ledger: DataFrame) -> DataFrame:
    """Per run and table: latest state and run-level inputs.

    Every aggregate here (latest by seq, min, max) gives the same result when
    a row is repeated, so it can run on a stream without deduplication.
    """
    return (
        ledger.groupBy(*RUN_TABLE)
        .agg(
            F.max_by(F.struct("state", "n_rows", "mapping_id"), "seq").alias("l"),
            F.max("seq").alias("last_seq"),
            F.min("run_started_at").alias("run_started_at"),
            F.max("recorded_at").alias("max_recorded_at"),
        )
        .select(
            *RUN_TABLE,
            F.col("l.state").alias("state"),
            F.col("l.n_rows").alias("n_rows"),
            F.col("l.mapping_id").alias("mapping_id"),
            "last_seq", "run_started_at", "max_recorded_at",
        )
    )


def run_stats(per_table: DataFrame) -> DataFrame:
    """Per run statistics from the per-table latest states."""
    state = F.col("state")
    runs = per_table.groupBy("run_id").agg(
        F.max_by("mapping_id", "last_seq").alias("mapping_id"),
        F.count(F.lit(1)).alias("tables_selected"),
        F.count_if(state == "loaded").alias("tables_loaded"),
        F.count_if(state == "loading").alias("tables_loading"),
        F.count_if(state == "queued").alias("tables_queued"),
        F.count_if(state == "errored").alias("tables_errored"),
        F.coalesce(
            F.sum(F.when(state == "loaded", F.coalesce("n_rows", F.lit(0)))), F.lit(0)
        ).cast("bigint").alias("n_rows"),
        F.min("run_started_at").alias("started_at"),
        F.max("max_recorded_at").alias("ended_at"),
    )
    return runs.select(
        "run_id", "mapping_id",
        *[F.col(c).cast("bigint").alias(c) for c in (
            "tables_selected", "tables_loaded", "tables_loading", "tables_queued",
            "tables_errored")],
        "n_rows", "started_at", "ended_at",
        seconds_between(F.col("started_at"), F.col("ended_at")).alias("elapsed_seconds"),
        (F.lit(100.0) * F.col("tables_loaded") / F.col("tables_selected")).alias("progress_pct"),
        (F.col("tables_loaded") == F.col("tables_selected")).alias("succeeded"),
    )


def load_stats(ledger: DataFrame) -> DataFrame:
    """Per run: table counts by latest state, rows, elapsed time, success."""
    return run_stats(per_run_table_state(dedup(ledger)))


def run_status(ledger: DataFrame) -> DataFrame:
    """Per run: mapping_id of its latest row and whether it is finished.

    A run is finished when every table it has rows for ended loaded or
    errored; otherwise it stopped part way.
    """
    t = per_run_table_attempts(ledger)
    return t.groupBy("run_id").agg(
        F.max_by("mapping_id", "last_seq").alias("mapping_id"),
        F.bool_and(F.col("state").isin("loaded", "errored")).alias("finished"),
        F.max("last_seq").alias("last_seq"),
    )


def _next_start(finished: Column) -> Column:
    return F.when(finished, F.lit("reload-target")).otherwise(F.lit("resume-processing"))


def start_mode(ledger: DataFrame) -> DataFrame:
    """Per run: reload when finished, resume when stopped before finishing."""
    return run_status(ledger).select(
        "run_id", "mapping_id", "finished", _next_start(F.col("finished")).alias("next_start")
    )


def next_start_per_mapping(rules: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per mapping: first start, reload of a finished run or resume of a stopped one."""
    last_run = (
        dedup(ledger)
        .groupBy("mapping_id")
        .agg(F.max_by("run_id", "seq").alias("last_run_id"))
    )
    status = run_status(ledger).select(
        F.col("run_id").alias("last_run_id"), "finished"
    )
    mappings = rules.select("mapping_id").distinct()
    return (
        mappings.join(last_run, "mapping_id", "left")
        .join(status, "last_run_id", "left")
        .select(
            "mapping_id", "last_run_id",
            F.when(F.col("last_run_id").isNull(), F.lit("start-replication"))
            .otherwise(_next_start(F.col("finished"))).alias("next_start"),
        )
    )


def resume_plan(ledger: DataFrame) -> DataFrame:
    """For each stopped run, the tables a resume must load again."""
    t = per_run_table_attempts(ledger)
    stopped = (
        t.groupBy("run_id")
        .agg(F.bool_or(F.col("state").isin("queued", "loading")).alias("stopped"))
        .where("stopped")
        .select("run_id")
    )
    return (
        t.where(F.col("state") != "loaded")
        .join(stopped, "run_id", "left_semi")
        .select(*RUN_TABLE, F.col("state").alias("last_state"))
    )


def published_loads(ledger: DataFrame) -> DataFrame:
    """One row per run and table that has a loaded row: that row (greatest seq)."""
    cols = [c for c in LEDGER_COLUMNS if c not in RUN_TABLE]
    return (
        dedup(ledger)
        .where(F.col("state") == "loaded")
        .groupBy(*RUN_TABLE)
        .agg(F.max_by(F.struct(*cols), "seq").alias("l"))
        .select(*RUN_TABLE, *[F.col(f"l.{c}").alias(c) for c in cols])
    )


def _with_visibility(ledger: DataFrame) -> DataFrame:
    """Published loads with ``visible``: the newest full load and later increments."""
    pub = published_loads(ledger)
    base = pub.groupBy(*TABLE).agg(
        F.max(F.when(F.col("kind") == "full", F.col("seq"))).alias("base_seq")
    )
    visible = F.when(F.col("base_seq").isNull(), F.col("kind") == "incremental").otherwise(
        (F.col("seq") == F.col("base_seq"))
        | ((F.col("kind") == "incremental") & (F.col("seq") > F.col("base_seq")))
    )
    return pub.join(base, TABLE, "left").withColumn("visible", visible)


def published_view(ledger: DataFrame) -> DataFrame:
    """The loads a reader of each landed table sees."""
    return _with_visibility(ledger).where("visible").select(
        *TABLE, "run_id", "kind", "path", "format", "n_rows", "seq"
    )


def visible_loads(ledger: DataFrame) -> DataFrame:
    """Visible loads with every ledger column, for readers and bookmarks."""
    return _with_visibility(ledger).where("visible").select(*LEDGER_COLUMNS)


def superseded_runs(ledger: DataFrame) -> DataFrame:
    """Published loads no reader sees any more; a reload may remove them."""
    return _with_visibility(ledger).where(~F.col("visible")).select(
        *TABLE, "run_id", "kind", "path"
    )


def bookmark_state(ledger: DataFrame) -> DataFrame:
    """Per landed table, the bookmark its next incremental load starts from."""
    v = visible_loads(ledger)
    has_mark = (F.col("kind") == "incremental") & F.col("bookmark").isNotNull()
    return v.groupBy(*TABLE).agg(
        F.max_by("bookmark", F.when(has_mark, F.col("seq"))).alias("bookmark")
    )


def table_load_trend(ledger: DataFrame) -> DataFrame:
    """Each table's size from full load to full load, with the change."""
    full = published_loads(ledger).where(F.col("kind") == "full")
    w = Window.partitionBy(*TABLE).orderBy("seq")
    prev = F.lag("n_rows").over(w)
    return full.select(
        *TABLE, "run_id", "seq", "n_rows",
        prev.alias("prev_n_rows"),
        (F.col("n_rows") - prev).alias("change"),
    )


def table_size_forecast(ledger: DataFrame) -> DataFrame:
    """Each table's expected rows at its next full load: a straight line through its full loads so far.

    The line is fitted by least squares over the loads' order.  A table with
    one load is expected to stay as it is, and none to fall below 0 rows.
    """
    full = published_loads(ledger).where((F.col("kind") == "full") & F.col("n_rows").isNotNull())
    numbered = full.withColumn("no", F.row_number().over(Window.partitionBy(*TABLE).orderBy("seq")))
    line = F.regr_intercept("n_rows", "no") + F.regr_slope("n_rows", "no") * (F.count("*") + 1)
    last = F.max_by("n_rows", "no")
    return numbered.groupBy(*TABLE).agg(
        F.count("*").alias("n_loads"), last.alias("last_n_rows"),
        F.greatest(F.lit(0.0), F.when(F.count("*") == 1, last.cast("double")).otherwise(line)).alias("next_n_rows"))


def run_table_durations(ledger: DataFrame) -> DataFrame:
    """Per successful run and table: loading and loaded times, rows per second."""
    t = (
        dedup(ledger)
        .groupBy(*RUN_TABLE)
        .agg(
            F.max_by(F.struct("state", "recorded_at", "n_rows"), "seq").alias("l"),
            F.max_by("recorded_at", F.when(F.col("state") == "loading", F.col("seq"))).alias(
                "loading_at"
            ),
        )
        .where(F.col("l.state") == "loaded")
    )
    seconds = seconds_between(F.col("loading_at"), F.col("l.recorded_at"))
    return t.select(
        *RUN_TABLE, "loading_at",
        F.col("l.recorded_at").alias("loaded_at"),
        seconds.alias("seconds"),
        F.col("l.n_rows").alias("n_rows"),
        F.when(seconds > 0, F.col("l.n_rows") / seconds).alias("rows_per_second"),
    )


def load_duration_quantiles(ledger: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of load seconds per table."""
    d = run_table_durations(ledger).where(F.col("seconds").isNotNull())
    return d.groupBy(*TABLE).agg(
        F.count(F.lit(1)).alias("n_loads"),
        F.percentile_approx("seconds", 0.5, accuracy).alias("p50"),
        F.percentile_approx("seconds", 0.95, accuracy).alias("p95"),
    )


def errored_tables(ledger: DataFrame) -> DataFrame:
    """Tables that failed: how often, the latest error, and whether failing now."""
    errored = F.col("state") == "errored"
    t = (
        dedup(ledger)
        .groupBy(*TABLE)
        .agg(
            F.count_if(errored).alias("n_errors"),
            F.max_by(
                F.struct("run_id", "error", "recorded_at"), F.when(errored, F.col("seq"))
            ).alias("e"),
            F.max_by("state", "seq").alias("last_state"),
        )
        .where(F.col("n_errors") > 0)
    )
    return t.select(
        *TABLE, F.col("n_errors").cast("bigint").alias("n_errors"),
        F.col("e.run_id").alias("last_run_id"),
        F.col("e.error").alias("last_error"),
        F.col("e.recorded_at").alias("last_errored_at"),
        (F.col("last_state") == "errored").alias("failing_now"),
    )


def ledger_anomalies(ledger: DataFrame, block: int = 1 << 16) -> DataFrame:
    """Rows that break the ledger's rules, one per seq and issue.

    'late' needs the running maximum of recorded_at in seq order.  Instead of a
    global window (one task), seq is cut into fixed-width blocks: a window per
    block gives the maximum inside it, and the small per-block table gives the
    maximum of all earlier blocks.
    """
    repeated = (
        ledger.groupBy("seq").agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") > 1)
        .select("seq", F.lit("repeated").alias("issue"), "n_copies")
    )

    d = dedup(ledger).withColumn("block", F.floor(F.col("seq") / F.lit(block)))
    in_block = Window.partitionBy("block").orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    earlier_blocks = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    block_max = (
        d.groupBy("block").agg(F.max("recorded_at").alias("bmax"))
        .select("block", F.max("bmax").over(earlier_blocks).alias("before_block"))
    )
    prior = F.greatest(F.col("within"), F.col("before_block"))
    late = (
        d.select("seq", "block", "recorded_at", F.max("recorded_at").over(in_block).alias("within"))
        .join(block_max, "block", "left")
        .where(F.col("recorded_at") < prior)
        .select("seq", F.lit("late").alias("issue"), F.lit(None).cast("bigint").alias("n_copies"))
    )

    by_run_table = Window.partitionBy(*RUN_TABLE)
    first_loading = F.min(F.when(F.col("state") == "loading", F.col("seq"))).over(by_run_table)
    loaded = d.where(F.col("state") == "loaded").select("seq", "n_rows", *RUN_TABLE)
    with_loading = d.select(*RUN_TABLE, "seq", "state", "n_rows", first_loading.alias("fl")).where(
        F.col("state") == "loaded"
    )
    no_loading = with_loading.where(
        F.col("fl").isNull() | (F.col("fl") >= F.col("seq"))
    ).select("seq", F.lit("loaded_without_loading").alias("issue"), F.lit(None).cast("bigint").alias("n_copies"))
    no_rows = loaded.where(F.col("n_rows").isNull()).select(
        "seq", F.lit("loaded_without_rows").alias("issue"), F.lit(None).cast("bigint").alias("n_copies")
    )
    return repeated.unionByName(late).unionByName(no_loading).unionByName(no_rows).distinct()


def daily_load_volume(ledger: DataFrame) -> DataFrame:
    """Published loads per day and landing format: loads and rows."""
    return (
        dedup(ledger)
        .where(F.col("state") == "loaded")
        .groupBy(F.to_date("recorded_at").alias("load_date"), "format")
        .agg(
            F.count(F.lit(1)).alias("n_loads"),
            F.sum(F.coalesce("n_rows", F.lit(0))).cast("bigint").alias("n_rows"),
        )
    )


def stale_tables(ledger: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Tables whose latest successful load is older than ``days`` at ``as_of``."""
    as_of_col = F.lit(as_of).cast("timestamp_ntz")
    t = (
        dedup(ledger)
        .where(F.col("state") == "loaded")
        .groupBy(*TABLE)
        .agg(
            F.max("recorded_at").alias("last_loaded_at"),
            F.max_by("run_id", F.struct("recorded_at", "seq")).alias("last_run_id"),
        )
    )
    cutoff = as_of_col - F.expr(f"INTERVAL {int(days)} DAYS")
    days_since = F.floor(
        F.timestamp_diff("MICROSECOND", F.col("last_loaded_at"), as_of_col) / F.lit(86_400_000_000)
    ).cast("bigint")
    return t.where(F.col("last_loaded_at") < cutoff).select(
        *TABLE, "last_loaded_at", "last_run_id", days_since.alias("days_since")
    )


def never_loaded_tables(catalog: DataFrame, ledger: DataFrame) -> DataFrame:
    """Catalog base tables that no run has loaded, and whether any run tried."""
    seen = ledger.groupBy(*TABLE).agg(
        F.bool_or(F.col("state") == "loaded").alias("loaded")
    )
    return (
        catalog.where(F.col("table_type") == "BASE TABLE")
        .join(seen, TABLE, "left")
        .where(F.col("loaded").isNull() | ~F.col("loaded"))
        .select("object_id", *TABLE, F.col("loaded").isNotNull().alias("attempted"))
    )
