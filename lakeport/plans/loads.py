"""Load jobs: full load, reload, resume and incremental load.

Each selected table is one Spark job: scan the source (parallel ranges or file
splits), write the landing into a directory of its own, count rows on the way
with an ``Observation`` (no second pass), then append a ``loaded`` ledger row.
Table rows never pass through the driver; only the list of tables and one
count per table do.

The landing layout is ``<root>/<schema>/<table>/run=<run_id>/attempt=<n>``.
Published directories are never rewritten: a reload writes a new run, and a
resume writes a new attempt, so a failed job can only leave files that no
ledger row publishes.

While a process works on a run it renews a mark file.  A run whose mark is old or
gone can be resumed by another process, under the next attempt number.  Should the
first process wake up, the ledger ignores what it still publishes.
"""

from __future__ import annotations

import datetime as dt
import threading
import time
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeport.operators import checks
from lakeport.operators import ledger as L
from lakeport.operators.sinks import LOAD_DIALECT, CsvDialect, stamp, write_with_schema
from lakeport.plans.ledger_store import Ledger, attempt_number, now
from lakeport.session import fresh_dir
from lakeport.sources.landed import read_loads, read_published, schema_of, visible_loads
from lakeport.sources.selection import select_tables
from lakeport.sources.tables import Source, Split


@dataclass
class LoadSpec:
    """What to load, from where, to where, and how.

    ``bookmarks`` names the column of each (schema, table) that only grows and
    that incremental loads follow.  With ``stamp_column``, every landed row gets
    the time at which its load started in a column of that name, or
    ``stamp_at``, so that rows of repeated loads can be told apart.
    """

    source: Source
    root: str
    rules: DataFrame | None = None
    catalog: DataFrame | None = None
    mapping_id: int = 1
    format: str = "csv"
    split: dict[tuple[str, str], Split] = field(default_factory=dict)
    dialect: CsvDialect = LOAD_DIALECT
    parallelism: int = 4
    bookmarks: dict[tuple[str, str], str] = field(default_factory=dict)
    stamp_column: str | None = None
    stamp_at: dt.datetime | None = None

    def split_for(self, schema_name: str, table_name: str) -> Split | None:
        return self.split.get((schema_name, table_name))


# Directories this process wrote; only these may ever be removed by it.
_MADE_HERE: set[str] = set()


def new_run_id() -> str:
    return f"{now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def landing_dir(root: str, schema_name: str, table_name: str, run_id: str, attempt: int) -> str:
    return f"{root.rstrip('/')}/{schema_name}/{table_name}/run={run_id}/attempt={attempt}"


def selected_tables(spec: LoadSpec) -> list[tuple[str, str]]:
    """The (schema, table) pairs the spec's rules select from its catalog."""
    catalog = spec.catalog if spec.catalog is not None else spec.source.catalog()
    rules = spec.rules.where(F.col("mapping_id") == spec.mapping_id)
    # One mapping has a handful of rules; when none of their schema patterns
    # has a wildcard, only those schemas of the catalog can match.
    schemas = [r[0] for r in rules.select("schema_name").distinct().collect()]
    if schemas and all(p is not None and "%" not in p for p in schemas):
        catalog = catalog.where(F.lower("schema_name").isin(sorted({p.lower() for p in schemas})))
    rows = select_tables(rules, catalog).select("schema_name", "table_name").collect()
    if not rows:
        raise ValueError(f"mapping {spec.mapping_id} selects no table")
    return sorted({(r[0], r[1]) for r in rows})


def _error_text(exc: BaseException) -> str:
    return f"{type(exc).__name__}: {exc}"


def load_table(spec: LoadSpec, ledger: Ledger, run_id: str, run_started_at: dt.datetime,
               schema_name: str, table_name: str, kind: str = "full", attempt: int = 1,
               rows: DataFrame | None = None, bookmark: str | None = None,
               before_publish: Callable[[], None] | None = None) -> dict:
    """Land one table; record loading, then loaded or errored.  Never raises.

    ``before_publish`` is called once the files are complete; if it raises,
    they are not published.
    """
    path = landing_dir(spec.root, schema_name, table_name, run_id, attempt)
    base = dict(run_id=run_id, mapping_id=spec.mapping_id, schema_name=schema_name,
                table_name=table_name, kind=kind, run_started_at=run_started_at,
                path=path, format=spec.format)
    try:
        df = rows if rows is not None else spec.source.scan(
            schema_name, table_name, spec.split_for(schema_name, table_name))
        if spec.stamp_column:
            df = stamp(df, spec.stamp_column, spec.stamp_at or run_started_at)
        schema_json = df.schema.json()
    except Exception as exc:  # an unreadable table is an attempt that failed
        ledger.append([{**base, "state": "loading"}, {**base, "state": "errored", "error": _error_text(exc)}])
        return {**base, "state": "errored", "n_rows": None, "error": _error_text(exc)}
    try:
        ledger.append([{**base, "state": "loading", "schema_json": schema_json}])
        # The count is taken inside the write stage itself (the copy has no
        # shuffle), where each task's result counts once even when a lost
        # executor makes Spark run the task again.
        obs = Observation(f"load-{uuid.uuid4().hex[:8]}")
        column = spec.bookmarks.get((schema_name, table_name)) if kind == "full" else None
        high = [F.max(column).alias("high")] if column else []
        counted = df.observe(obs, F.count(F.lit(1)).alias("n_rows"), *high)
        _MADE_HERE.add(path)
        # The schema goes to the ledger and beside the files (a hidden folder
        # that readers of the directory skip).
        write_with_schema(counted, path, spec.format, spec.dialect)
        n_rows = int(obs.get.get("n_rows", 0))
        if column:
            bookmark = bookmark_text(obs.get.get("high"))
        if before_publish is not None:
            before_publish()
        ledger.append([{**base, "state": "loaded", "n_rows": n_rows, "schema_json": schema_json,
                        "bookmark": bookmark}])
        return {**base, "state": "loaded", "n_rows": n_rows}
    except Exception as exc:  # a failed table is recorded and the others go on
        ledger.append([{**base, "state": "errored", "error": _error_text(exc)}])
        return {**base, "state": "errored", "n_rows": None, "error": _error_text(exc)}


# A running load renews its mark this often, and counts as stopped after so long without.
BEAT_SECONDS = 30
STOPPED_SECONDS = 300


def _marks(spark: SparkSession, root: str, run_id: str) -> tuple:
    """The file system, the folder of a run's marks, and the newest mark's number and age in seconds (0: none)."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/_running/{run_id}")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    marks = {int(m.getPath().getName()): m.getModificationTime() / 1000 for m in fs.listStatus(folder)} if fs.exists(folder) else {}
    newest = max(marks, default=0)
    return fs, folder, newest, time.time() - marks[newest] if marks else 0.0


class RunTaken(RuntimeError):
    """Another process is at work on the run."""


@contextmanager
def marked_running(spark: SparkSession, root: str, run_id: str, attempt: int = 1) -> Iterator[None]:
    """Let other processes see that the run is at work until the block ends.

    The mark carries the attempt's number.  Of two processes that start the
    same attempt at once, one creates it and the other gets ``RunTaken``.
    """
    fs, folder, _, _ = _marks(spark, root, run_id)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, str(attempt))
    try:
        fs.create(path, False).close()
    except Py4JJavaError as exc:
        if fs.exists(path):
            raise RunTaken(f"run {run_id}, attempt {attempt}") from exc
        raise
    done = threading.Event()

    def renew() -> None:
        while not done.wait(BEAT_SECONDS):
            fs.create(path, True).close()

    beat = threading.Thread(target=renew, daemon=True)
    beat.start()
    try:
        yield
    finally:
        done.set()
        beat.join()
        fs.delete(path, False)


def is_running(spark: SparkSession, root: str, run_id: str) -> bool:
    """Whether some process is at work on the run: its newest mark was renewed lately."""
    _, _, newest, age = _marks(spark, root, run_id)
    return newest > 0 and age < STOPPED_SECONDS


def _run_tables(spec: LoadSpec, ledger: Ledger, run_id: str, started: dt.datetime,
                tables: list[tuple[str, str]], attempts: dict | None = None,
                kind: str = "full") -> list[dict]:
    attempts = attempts or {}
    jobs = [(s, t, attempts.get((s, t), 1)) for s, t in tables]
    if spec.parallelism <= 1 or len(jobs) <= 1:
        return [load_table(spec, ledger, run_id, started, s, t, kind, a) for s, t, a in jobs]
    # Independent tables run as concurrent Spark jobs sharing the cluster.
    with ThreadPoolExecutor(max_workers=spec.parallelism) as pool:
        futures = [pool.submit(load_table, spec, ledger, run_id, started, s, t, kind, a) for s, t, a in jobs]
        return [f.result() for f in futures]


@dataclass
class RunResult:
    run_id: str
    tables: list[dict]

    @property
    def succeeded(self) -> bool:
        return all(t["state"] == "loaded" for t in self.tables)


def full_load(spark: SparkSession, spec: LoadSpec, tables: list[tuple[str, str]] | None = None,
              run_id: str | None = None, ledger: Ledger | None = None) -> RunResult:
    """Copy each selected table once and unchanged into a new run directory."""
    tables = tables if tables is not None else selected_tables(spec)
    ledger = ledger or Ledger(spark, spec.root)
    run_id = run_id or new_run_id()
    started = now()
    ledger.defer([
        dict(run_id=run_id, mapping_id=spec.mapping_id, schema_name=s, table_name=t, kind="full",
             state="queued", run_started_at=started)
        for s, t in tables
    ])
    with marked_running(spark, spec.root, run_id):
        return RunResult(run_id, _run_tables(spec, ledger, run_id, started, tables))


def resume(spark: SparkSession, spec: LoadSpec, run_id: str) -> RunResult:
    """Continue a stopped run: load again only its tables without a loaded row.

    A table whose increment stopped gets an increment again, from its current
    bookmark; ``spec.bookmarks`` must name its column.
    """
    ledger = Ledger(spark, spec.root)
    led = ledger.read().where(F.col("run_id") == run_id)
    state = L.per_run_table_attempts(led).select("schema_name", "table_name", "kind", "state", "run_started_at").collect()
    if not state:
        raise ValueError(f"run {run_id} has no ledger rows")
    todo = sorted((r["schema_name"], r["table_name"]) for r in state if r["state"] != "loaded")
    increments = {(r["schema_name"], r["table_name"]) for r in state if r["kind"] == "incremental"}.intersection(todo)
    unknown = sorted(increments - spec.bookmarks.keys())
    if unknown:
        raise ValueError(f"run {run_id} stopped in increments of {unknown}, whose bookmark columns the spec does not name")
    tried = ledger.rows().where(F.col("run_id") == run_id).agg(F.max(attempt_number(F.col("path")))).first()[0]
    attempt = max(tried, _marks(spark, spec.root, run_id)[2]) + 1
    started = min(r["run_started_at"] for r in state)
    with marked_running(spark, spec.root, run_id, attempt):
        # From here on, no earlier attempt of these tables can publish them.
        ledger.append([dict(run_id=run_id, mapping_id=spec.mapping_id, schema_name=s, table_name=t, state="queued",
                            kind="incremental" if (s, t) in increments else "full", run_started_at=started,
                            path=landing_dir(spec.root, s, t, run_id, attempt)) for s, t in todo])
        done = _run_tables(spec, ledger, run_id, started, [t for t in todo if t not in increments], dict.fromkeys(todo, attempt))
        for s, t in sorted(increments):
            low, high, rows = new_rows(spec, ledger, s, t, spec.bookmarks[s, t])
            # With nothing new the run still has to end, so it publishes no rows.
            done.append(load_table(spec, ledger, run_id, started, s, t, "incremental", attempt,
                                   rows=rows, bookmark=low if high is None else high))
    return RunResult(run_id, done)


def resume_until_done(spark: SparkSession, spec: LoadSpec, run_id: str, patience: int = 10,
                      before_attempt=None) -> int:
    """Resume a run until every table is loaded; returns the attempts made.

    It goes on as long as tables get loaded, and raises after ``patience``
    attempts in a row that loaded none.  ``before_attempt(n)`` is called before the n-th resume (n from 2).
    """
    n, fewest, idle = 1, None, 0
    while True:
        status = L.per_run_table_attempts(Ledger(spark, spec.root).read().where(F.col("run_id") == run_id))
        missing = status.where(F.col("state") != "loaded").count()
        if missing == 0:
            return n
        idle = 0 if fewest is None or missing < fewest else idle + 1
        fewest = missing
        if idle >= patience:
            raise RuntimeError(f"run {run_id}: the last {idle} of {n} attempts loaded none of {missing} missing tables")
        n += 1
        if before_attempt is not None:
            before_attempt(n)
        resume(spark, spec, run_id)


def reload(spark: SparkSession, spec: LoadSpec, tables: list[tuple[str, str]] | None = None,
           remove_superseded: bool = True) -> RunResult:
    """Run a finished load again into a new run that replaces the previous one.

    The old run stays readable until the new loaded row publishes the new
    one; a table whose reload fails keeps its previous load.  Afterwards,
    superseded directories that this process wrote are removed.
    """
    result = full_load(spark, spec, tables)
    if remove_superseded:
        prune_superseded(spark, spec.root)
    return result


def prune_superseded(spark: SparkSession, root: str) -> list[str]:
    """Delete superseded run directories, only those written by this process."""
    gone = L.superseded_runs(Ledger(spark, root).read()).select("path").collect()
    removed = []
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for r in gone:
        p = r["path"]
        if p in _MADE_HERE:
            hp = jvm.org.apache.hadoop.fs.Path(p)
            hp.getFileSystem(conf).delete(hp, True)
            _MADE_HERE.discard(p)
            removed.append(p)
    return removed


def bookmark_text(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value.isoformat(sep=" ")
    return str(value)


def current_bookmark(spec: LoadSpec, ledger: Ledger, schema_name: str, table_name: str, column: str) -> str | None:
    """The highest value of ``column`` in the visible loads.

    Loads that stored a bookmark are taken at their word.  The others, such as
    streamed ones, are asked for their maximum in one scan.
    """
    visible = visible_loads(ledger.read(), schema_name, table_name)
    unmarked = [load for load in visible if load["bookmark"] is None and load["n_rows"] != 0]
    marks = {load["bookmark"] for load in visible} - {None}
    rows = read_loads(ledger.spark, unmarked, dialect=spec.dialect) if unmarked else None
    if rows is not None and column in rows.columns:
        marks |= {bookmark_text(rows.agg(F.max(column)).first()[0])} - {None}
    if len(marks) < 2:
        return next(iter(marks), None)
    # Marks are text, but their order is that of the column's type.
    kind = next(f.dataType for load in visible for f in schema_of(load["schema_json"]) if f.name.lower() == column.lower())
    texts = ledger.spark.createDataFrame([(m,) for m in sorted(marks)], "mark string")
    return texts.agg(F.max_by("mark", F.col("mark").cast(kind))).first()[0]


def new_rows(spec: LoadSpec, ledger: Ledger, schema_name: str, table_name: str, column: str,
             source_rows: DataFrame | None = None, since: str | None = None) -> tuple[str | None, str | None, DataFrame]:
    """The current bookmark, the source's high mark past it (None: nothing new) and the rows between."""
    low = current_bookmark(spec, ledger, schema_name, table_name, column)
    if low is None:
        low = since
    src = source_rows if source_rows is not None else spec.source.scan(
        schema_name, table_name, spec.split_for(schema_name, table_name))
    col_type = src.schema[column].dataType
    window = F.col(column).isNotNull()
    if low is not None:
        window = window & (F.col(column) > F.lit(low).cast(col_type))
    high = bookmark_text(src.where(window).agg(F.max(column)).first()[0])
    if high is None:
        return low, None, src.where(F.lit(False))
    return low, high, src.where(window & (F.col(column) <= F.lit(high).cast(col_type)))


def incremental_load(spark: SparkSession, spec: LoadSpec, schema_name: str, table_name: str,
                     column: str, source_rows: DataFrame | None = None,
                     since: str | None = None) -> dict | None:
    """Load only rows past the visible landing's bookmark, up to the source's current high mark.

    The landing may end in a full load or an increment.  ``since`` is where to
    start when nothing is landed yet.
    The window ``(bookmark, high]`` is a plain filter on the scan, so it is
    pushed into the database or the Parquet reader.  The new high mark is
    stored in the ledger row that publishes the files.  When no row is new,
    nothing is written and no ledger row is added.  Returns the table's
    result, or None when nothing was new.
    """
    ledger = Ledger(spark, spec.root)
    _, high, rows = new_rows(spec, ledger, schema_name, table_name, column, source_rows, since)
    if high is None:
        return None
    run_id = new_run_id()
    started = now()
    ledger.append([dict(run_id=run_id, mapping_id=spec.mapping_id, schema_name=schema_name,
                        table_name=table_name, kind="incremental", state="queued",
                        run_started_at=started)])
    with marked_running(spark, spec.root, run_id):
        return load_table(spec, ledger, run_id, started, schema_name, table_name, "incremental", 1,
                          rows=rows, bookmark=high)


def append_increment(spark: SparkSession, spec: LoadSpec, schema_name: str, table_name: str,
                     rows: DataFrame, bookmark: str | None = None,
                     run_id: str | None = None) -> dict:
    """Publish ``rows`` as an incremental load of a table in a run of its own."""
    ledger = Ledger(spark, spec.root)
    run_id = run_id or new_run_id()
    started = now()
    ledger.append([dict(run_id=run_id, mapping_id=spec.mapping_id, schema_name=schema_name,
                        table_name=table_name, kind="incremental", state="queued",
                        run_started_at=started)])
    return load_table(spec, ledger, run_id, started, schema_name, table_name, "incremental", 1,
                      rows=rows, bookmark=bookmark)


def split_from_landing(spark: SparkSession, root: str, schema_name: str, table_name: str, column: str,
                       num_partitions: int = 16, hot_column: str | None = None,
                       hot_parts: int = 8) -> Split | None:
    """Ranges for the next database scan of a table, taken from its current landing.

    Approximate quantiles of the split column over the visible landing give
    ranges of about equal row counts; with ``hot_column``, values holding more
    than one range's share of rows are cut further by that column.  Reading
    the landing costs the lake, not the database.  None when nothing is landed.
    """
    try:
        landed_rows = read_published(spark, root, schema_name, table_name)
    except ValueError:
        return None
    cuts = tuple(r.boundary for r in checks.balanced_splits(landed_rows, column, num_partitions).collect()
                 if r.boundary is not None)
    hot: tuple = ()
    if hot_column is not None:
        hot = tuple(r[column] for r in checks.hot_keys(landed_rows, column, 1.0 / num_partitions).collect())
    return Split(column, num_partitions, boundaries=cuts or None, hot_values=hot,
                 hot_column=hot_column, hot_parts=hot_parts)


def next_start(spark: SparkSession, spec: LoadSpec) -> tuple[str, str | None]:
    """How the spec's mapping starts next, and its latest run.

    'start-replication' if it never ran, 'none' while a process is at work on
    its latest run, 'reload-target' once every table of that run has loaded or
    failed, and 'resume-processing' if the run stopped part way.
    """
    led = Ledger(spark, spec.root).read().where(F.col("mapping_id") == spec.mapping_id)
    last = L.dedup(led).agg(F.max_by("run_id", "seq")).first()[0]
    if last is None:
        return "start-replication", None
    if is_running(spark, spec.root, last):
        return "none", last
    finished = L.run_status(led.where(F.col("run_id") == last)).first()["finished"]
    return "reload-target" if finished else "resume-processing", last


def start(spark: SparkSession, spec: LoadSpec, tables: list[tuple[str, str]] | None = None) -> tuple[str, RunResult | None]:
    """Start the spec's mapping the way its ledger says, and return that way and the result.

    ``tables`` names the tables and their order instead of the rules.
    """
    how, last = next_start(spark, spec)
    if how == "start-replication":
        return how, full_load(spark, spec, tables)
    if how == "reload-target":
        return how, reload(spark, spec, tables)
    if how == "resume-processing":
        try:
            return how, resume(spark, spec, last)
        except RunTaken:
            return "none", None
    return how, None


# Bytes that a compacted landing's files have about.
FILE_BYTES = 128 * 1024 * 1024


def compact(spark: SparkSession, spec: LoadSpec, schema_name: str, table_name: str) -> dict:
    """Merge the visible loads of a table into one new full load of few files.

    Reads the landed files, not the source.  The merged load carries the
    bookmark on, so increments go on after it.  Readers see the old loads until
    its ledger row is written, and the merged one from then on.  If another
    load was published meanwhile, nothing is published and the result's state
    is ``errored``; compact again.
    """
    ledger = Ledger(spark, spec.root)
    loads = visible_loads(ledger.read(), schema_name, table_name)
    rows = read_loads(spark, loads, dialect=spec.dialect)
    column = spec.bookmarks.get((schema_name, table_name))
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load([load["path"] for load in loads])
    size = files.agg(F.sum("length")).first()[0] or 0

    def unchanged() -> None:
        if [load["path"] for load in visible_loads(ledger.read(), schema_name, table_name)] != [load["path"] for load in loads]:
            raise RuntimeError("another load was published while this one was merging")

    run_id = new_run_id()
    with marked_running(spark, spec.root, run_id):
        return load_table(replace(spec, stamp_column=None), ledger, run_id, now(), schema_name, table_name, rows=rows.coalesce(-(-size // FILE_BYTES) or 1),
                          bookmark=current_bookmark(spec, ledger, schema_name, table_name, column) if column else None,
                          before_publish=unchanged)


def repair(spark: SparkSession, spec: LoadSpec, schema_name: str, table_name: str) -> str | None:
    """Mend a landed copy that differs from its source, row by row and without a key.

    Surplus rows go and missing ones are added from the source.  What stays is
    published as a new full load, and what is added as an increment after it,
    both by one ledger write, so readers see either the old or the mended copy.
    Without surplus rows only the increment is landed.  Returns the run that
    added rows or rewrote the copy, or None if there was nothing to mend.
    Raises if the mended copy still differs.
    """
    ledger = Ledger(spark, spec.root)
    source = spec.source.scan(schema_name, table_name, spec.split_for(schema_name, table_name))
    landed = read_published(spark, spec.root, schema_name, table_name, spec.dialect)
    # Comparing shuffles both tables whole, so it is done once and its counts are kept.
    path = fresh_dir(spark, "row-counts")
    checks.row_counts(source, landed).write.parquet(path)
    counts = spark.read.parquet(path)
    surplus, differing = counts.agg(F.count_if(F.col("__s") < F.col("__c")), F.count_if(F.col("__s") != F.col("__c"))).first()
    if differing == 0:
        return None
    run_id, started = new_run_id(), now()
    ledger.hold()
    with marked_running(spark, spec.root, run_id):
        parts = []
        if surplus:
            parts.append((run_id, "full", checks.common_rows(counts)))
        parts.append((f"{run_id}-added", "incremental", checks.missing_rows(counts)))
        done = [load_table(spec, ledger, run, started, schema_name, table_name, kind, rows=rows) for run, kind, rows in parts]
        if any(d["state"] != "loaded" for d in done):
            raise RuntimeError("; ".join(str(d.get("error")) for d in done if d["state"] != "loaded"))
        ledger.flush()
    if not checks.reconcile(source, read_published(spark, spec.root, schema_name, table_name, spec.dialect)).isEmpty():
        raise RuntimeError(f"{schema_name}.{table_name} changed while it was mended")
    return run_id
