"""Ready-made jobs over a folder of Parquet tables.

Each job takes a session and the folder holding the tables (``raw_src``,
``landed_src``, ``src_text``, ``catalog_tables``, ``selection_rules``,
``load_ledger``, ``landed_files`` and the shared ``orders``, ``lineitem`` ...
tables, one ``<name>.parquet`` each) and returns a DataFrame.  Jobs that land
data write into a fresh directory under the session's shared checkpoint
folder and return the landing read back through the ledger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeport.functions import conform as C
from lakeport.operators import checks, landing, ledger, schema
from lakeport.operators import sinks
from lakeport.plans import loads
from lakeport.session import fresh_dir
from lakeport.sources import landed, selection
from lakeport.sources.tables import Split, TableSource

# The landing root the object listing and ledger paths were recorded under.
LISTED_ROOT = "file:///lake/landing"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _ledger(spark, d):
    return table(spark, d, "load_ledger")


def _files(spark, d):
    return table(spark, d, "landed_files")


# ----------------------------------------------------------------- ledger


def ledger_dedup_job(spark, d):
    return ledger.dedup(_ledger(spark, d))


def table_last_state_job(spark, d):
    return ledger.table_last_state(_ledger(spark, d))


def attempts_per_table_job(spark, d):
    return ledger.attempts_per_table(_ledger(spark, d))


def load_stats_job(spark, d):
    return ledger.load_stats(_ledger(spark, d))


def resume_plan_job(spark, d):
    return ledger.resume_plan(_ledger(spark, d))


def start_mode_job(spark, d):
    return ledger.start_mode(_ledger(spark, d))


def next_start_per_mapping_job(spark, d):
    return ledger.next_start_per_mapping(table(spark, d, "selection_rules"), _ledger(spark, d))


def published_view_job(spark, d):
    return ledger.published_view(_ledger(spark, d))


def superseded_runs_job(spark, d):
    return ledger.superseded_runs(_ledger(spark, d))


def bookmark_state_job(spark, d):
    return ledger.bookmark_state(_ledger(spark, d))


def table_load_trend_job(spark, d):
    return ledger.table_load_trend(_ledger(spark, d))


def table_size_forecast_job(spark, d):
    return ledger.table_size_forecast(_ledger(spark, d))


def run_table_durations_job(spark, d):
    return ledger.run_table_durations(_ledger(spark, d))


def load_duration_quantiles_job(spark, d):
    return ledger.load_duration_quantiles(_ledger(spark, d))


def errored_tables_job(spark, d):
    return ledger.errored_tables(_ledger(spark, d))


def ledger_anomalies_job(spark, d):
    return ledger.ledger_anomalies(_ledger(spark, d))


def daily_load_volume_job(spark, d):
    return ledger.daily_load_volume(_ledger(spark, d))


def stale_tables_job(spark, d, as_of: dt.datetime = dt.datetime(2027, 1, 1)):
    return ledger.stale_tables(_ledger(spark, d), as_of)


def never_loaded_tables_job(spark, d):
    return ledger.never_loaded_tables(table(spark, d, "catalog_tables"), _ledger(spark, d))


def evolve_schema_job(spark, d):
    return schema.evolve_schema(_ledger(spark, d))


def schema_conflicts_job(spark, d):
    return schema.schema_conflicts(_ledger(spark, d))


# ---------------------------------------------------------------- landing


def landing_inventory_job(spark, d):
    return landing.landing_inventory(_files(spark, d), _ledger(spark, d))


def orphan_files_job(spark, d):
    return landing.orphan_files(_files(spark, d), _ledger(spark, d), LISTED_ROOT)


def inventory_vs_ledger_job(spark, d):
    return landing.inventory_vs_ledger(_files(spark, d), _ledger(spark, d))


def small_files_report_job(spark, d):
    return landing.small_files_report(_files(spark, d), _ledger(spark, d))


def storage_by_schema_job(spark, d):
    return landing.storage_by_schema(_files(spark, d), _ledger(spark, d))


def landing_growth_job(spark, d):
    return landing.landing_growth(_files(spark, d), _ledger(spark, d))


def landing_path_collisions_job(spark, d):
    return checks.landing_path_collisions(table(spark, d, "catalog_tables"))


# -------------------------------------------------------------- profiling


def row_count_job(spark, d):
    names = ["raw_src", "landed_src", "src_text", "load_ledger", "landed_files"]
    return checks.row_count({n: table(spark, d, n) for n in names})


def column_profile_job(spark, d):
    return checks.column_profile(table(spark, d, "raw_src"))


def approx_distinct_job(spark, d):
    return checks.approx_distinct({n: table(spark, d, n) for n in ("raw_src", "landed_src")})


def duplicate_rows_job(spark, d):
    return checks.duplicate_rows(table(spark, d, "raw_src"))


def hot_keys_job(spark, d):
    return checks.hot_keys(table(spark, d, "raw_src"), "empid")


def text_risks_job(spark, d):
    return checks.text_risks(table(spark, d, "raw_src"))


def split_bounds_job(spark, d):
    return checks.split_bounds(table(spark, d, "raw_src"), "empid")


def split_skew_job(spark, d):
    return checks.split_skew(table(spark, d, "raw_src"), "empid", 16)


def balanced_splits_job(spark, d):
    return checks.balanced_splits(table(spark, d, "raw_src"), "empid", 16)


def reconcile_job(spark, d):
    return checks.reconcile(table(spark, d, "raw_src"), table(spark, d, "landed_src"))


def verify_migration_job(spark, d):
    return checks.verify_copy(table(spark, d, "raw_src"), table(spark, d, "landed_src"), "raw_src")


# ------------------------------------------------------------------ rules


def select_tables_job(spark, d):
    return selection.select_tables(table(spark, d, "selection_rules"), table(spark, d, "catalog_tables"))


def rule_errors_job(spark, d):
    return selection.rule_errors(table(spark, d, "selection_rules"), table(spark, d, "catalog_tables"))


def scan_selected_counts(source: TableSource, rules: DataFrame) -> DataFrame:
    """Row counts of the tables a rule list selects, by lower-case table name."""
    scans = selection.scan_selected(source, rules)
    return checks.row_count({t.lower(): df for (_, t), df in scans.items()})


def scan_selected_job(spark, d):
    names = ["region", "nation", "supplier", "part"]
    source = TableSource(spark, {("tpch", n): f"{d}/{n}.parquet" for n in names})
    rules = selection.rules_frame(spark, [
        selection.Rule("tpch", "%ion", "include", rule_id="1"),
        selection.Rule("tpch", "part", "include", rule_id="2"),
        selection.Rule("tpch", "region", "exclude", rule_id="3"),
    ])
    return scan_selected_counts(source, rules)


# ---------------------------------------------------------------- conform

RAW_FIELDS = ["f1", "f2", "f3", "f4", "f5", "f6", "f7"]


def conform_flag_job(spark, d):
    return C.conform(table(spark, d, "src_text"), RAW_FIELDS, keep=("batch_id", "line_no"))


def conform_summary_job(spark, d):
    return C.conform_summary(conform_flag_job(spark, d))


# ------------------------------------------------------------------ loads


def raw_src_spec(spark, d, root, fmt="csv") -> loads.LoadSpec:
    """Mapping 1 over the catalog, with dbo.raw_src served from the raw_src table.

    The split on empid is what a database source of the same table would use
    for its eight parallel ranges; the Parquet table is read in file splits.
    """
    catalog = table(spark, d, "catalog_tables")
    source = TableSource(spark, {("dbo", "raw_src"): f"{d}/raw_src.parquet"}, catalog=catalog)
    return loads.LoadSpec(
        source=source, root=root, rules=table(spark, d, "selection_rules"), catalog=catalog,
        mapping_id=1, format=fmt, split={("dbo", "raw_src"): Split("empid", 8)},
    )


def load_raw_src(spark: SparkSession, d: str, root: str, fmt: str) -> tuple[str, str]:
    """Run mapping 1's full load and return the schema and name of dbo.raw_src as the catalog spells them.

    Rules ignore letter case, and the table lands under the catalog's spelling.
    """
    for t in loads.full_load(spark, raw_src_spec(spark, d, root, fmt)).tables:
        if (t["schema_name"].lower(), t["table_name"].lower()) == ("dbo", "raw_src"):
            if t["state"] != "loaded":
                raise RuntimeError(t["error"])
            return t["schema_name"], t["table_name"]
    raise ValueError("mapping 1 does not select dbo.raw_src")


def full_load_csv_job(spark, d):
    root = fresh_dir(spark, "full-load-csv")
    return landed.read_published(spark, root, *load_raw_src(spark, d, root, "csv"))


def full_load_parquet_job(spark, d):
    root = fresh_dir(spark, "full-load-parquet")
    return landed.read_published(spark, root, *load_raw_src(spark, d, root, "parquet"))


def land_and_read(spark, df: DataFrame, name: str, fmt: str = "csv", schema_name: str = "tpch") -> DataFrame:
    """Land one DataFrame as a full load in a fresh root and read it back."""
    root = fresh_dir(spark, f"land-{name}")
    spec = loads.LoadSpec(TableSource(spark, {(schema_name, name): df}), root, format=fmt)
    result = loads.full_load(spark, spec, tables=[(schema_name, name)])
    if not result.succeeded:
        raise RuntimeError(result.tables[0].get("error"))
    return landed.read_published(spark, root, schema_name, name)


def write_csv_job(spark, d):
    path = fresh_dir(spark, "write-csv")
    sinks.write_with_schema(table(spark, d, "raw_src"), path, "csv")
    return sinks.read_with_schema(spark, path, "csv")


def write_csv_documents_job(spark, d):
    path = fresh_dir(spark, "write-csv-documents")
    sinks.write_with_schema(table(spark, d, "documents"), path, "csv")
    return sinks.read_with_schema(spark, path, "csv")


def write_csv_pages_job(spark, d):
    path = fresh_dir(spark, "write-csv-pages")
    sinks.write_with_schema(table(spark, d, "pages"), path, "csv")
    return sinks.read_with_schema(spark, path, "csv")


def write_csv_nested_job(spark, d):
    path = fresh_dir(spark, "write-csv-nested")
    sinks.write_with_schema(table(spark, d, "embeddings"), path, "csv")
    return sinks.read_with_schema(spark, path, "csv")


def write_parquet_job(spark, d):
    path = fresh_dir(spark, "write-parquet")
    sinks.write_with_schema(table(spark, d, "lineitem"), path, "parquet")
    return sinks.read_with_schema(spark, path, "parquet")


def scan_landed_job(spark, d):
    """Land events as CSV, read them back typed and query them by name."""
    df = land_and_read(spark, table(spark, d, "events"), "events", "csv", "app")
    df.createOrReplaceTempView("landed_events")
    return spark.sql("SELECT * FROM landed_events")


def land_and_report(landed_orders: DataFrame) -> DataFrame:
    """Rows, revenue in whole cents and latest order date per status."""
    cents = F.round(F.col("o_totalprice") * 100).cast("bigint")
    return landed_orders.groupBy("o_orderstatus").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(cents).cast("bigint").alias("total_cents"),
        F.max("o_orderdate").alias("last_order"),
    )


def land_and_report_job(spark, d):
    return land_and_report(land_and_read(spark, table(spark, d, "orders"), "orders", "csv"))


def landed_column_stats_job(spark, d):
    return checks.column_stats(land_and_read(spark, table(spark, d, "raw_src"), "raw_src", "csv", "dbo"))


def landing_inventory_rows(spark: SparkSession, path: str, schema_json: str) -> DataFrame:
    """Part files of a landed CSV directory and the rows read from them.

    Files are listed without reading their content; rows are counted per
    file from the data itself, so header-only files count as zero rows.
    """
    listing = (
        spark.read.format("binaryFile").option("pathGlobFilter", "part-*")
        .load(path).select(F.col("_metadata.file_path").alias("uri"))
    )
    rows = (
        landed.scan_landed(spark, path, "csv", schema_json)
        .select(F.col("_metadata.file_path").alias("uri"))
        .groupBy("uri").agg(F.count(F.lit(1)).alias("n"))
    )
    per_file = listing.join(rows, "uri", "left")
    return per_file.agg(
        F.count(F.lit(1)).alias("n_files"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
    )


def landing_inventory_rows_job(spark, d, rows_per_file: int = 4000):
    root = fresh_dir(spark, "inventory-rows")
    dialect = sinks.CsvDialect(max_records_per_file=rows_per_file)
    orders = table(spark, d, "orders").coalesce(1)
    spec = loads.LoadSpec(TableSource(spark, {("tpch", "orders"): orders}), root, dialect=dialect)
    result = loads.full_load(spark, spec, tables=[("tpch", "orders")])
    t = result.tables[0]
    led = ledger.published_loads(loads.Ledger(spark, root).read()).where(F.col("run_id") == result.run_id)
    schema_json = led.select("schema_json").first()[0]
    return landing_inventory_rows(spark, t["path"], schema_json)


def convert_landing_format(spark: SparkSession, root: str, schema_name: str, table_name: str,
                           fmt: str = "parquet") -> loads.RunResult:
    """Rewrite a table's visible landing as a new full load in ``fmt`` and publish it."""
    current = landed.read_published(spark, root, schema_name, table_name)
    spec = loads.LoadSpec(TableSource(spark, {(schema_name, table_name): current}), root, format=fmt)
    return loads.full_load(spark, spec, tables=[(schema_name, table_name)])


def convert_landing_format_job(spark, d):
    root = fresh_dir(spark, "convert-format")
    key = load_raw_src(spark, d, root, "csv")
    convert_landing_format(spark, root, *key, "parquet")
    return landed.read_published(spark, root, *key)


def stamp_job(spark, d, at: dt.datetime = dt.datetime(2023, 6, 16, 0, 0, 0, 789000)):
    return sinks.stamp(table(spark, d, "customer"), "SRC_DTS", at.isoformat(sep=" "))


def migration_report(spark: SparkSession, spec: loads.LoadSpec, tables: list[tuple[str, str]]) -> DataFrame:
    """Load tables in one run, then verify each landed copy against its source."""
    result = loads.full_load(spark, spec, tables=tables)
    out = None
    for t in result.tables:
        s, name = t["schema_name"], t["table_name"]
        if t["state"] == "loaded":
            source_df = spec.source.scan(s, name)
            landed_df = landed.read_published(spark, spec.root, s, name)
            v = checks.verify_copy(source_df, landed_df, name)
            n_files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(
                t["path"]).select(F.count(F.lit(1)).alias("n_files"))
            row = v.join(n_files.select(F.lit(name).alias("table_name"), "n_files"), "table_name")
            row = row.select(
                "table_name", F.lit("loaded").alias("state"), "source_rows", "landed_rows",
                "n_files", F.col("verified").alias("exact"),
            )
        else:
            row = spark.createDataFrame(
                [(name, t["state"], None, None, None, False)],
                "table_name string, state string, source_rows bigint, landed_rows bigint, "
                "n_files bigint, exact boolean",
            )
        out = row if out is None else out.unionByName(row)
    return out


def migration_report_job(spark, d):
    root = fresh_dir(spark, "migration-report")
    source = TableSource(spark, {
        ("dbo", "raw_src"): f"{d}/raw_src.parquet",
        ("tpch", "nation"): f"{d}/nation.parquet",
        ("tpch", "orders"): f"{d}/orders.parquet",
    })
    spec = loads.LoadSpec(source, root, format="csv")
    return migration_report(spark, spec, [("dbo", "raw_src"), ("tpch", "nation"), ("tpch", "orders")])


# -------------------------------------------------------------- streaming

# Bytes of arrived files that one micro-batch of a running statistic takes.
BATCH_BYTES = 128 * 1024 * 1024


def stream_land_job(spark, d):
    """Stream raw_src's files into a Parquet landing with a checkpoint, then read it."""
    from lakeport.streaming import landing as S

    work = fresh_dir(spark, "stream-land")
    src = f"{d}/raw_src.parquet"
    S.land_stream(spark, src, table(spark, d, "raw_src").schema, f"{work}/landing",
                  f"{work}/checkpoint", max_files_per_trigger=1)
    return S.read_stream_landing(spark, f"{work}/landing")


def stream_conform_job(spark, d):
    """Conform src_text as a stream; the landing and quarantine together hold every row."""
    from lakeport.streaming import landing as S

    work = fresh_dir(spark, "stream-conform")
    S.conform_stream(spark, f"{d}/src_text.parquet", table(spark, d, "src_text").schema,
                     RAW_FIELDS, ("batch_id", "line_no"), f"{work}/landing",
                     f"{work}/quarantine", f"{work}/checkpoint", max_files_per_trigger=1)
    cols = ["batch_id", "line_no", *[c.name for c in C.RAW_SRC_COLUMNS], "reject_reason"]
    good = S.read_batches(spark, f"{work}/landing", cols)
    bad = S.read_batches(spark, f"{work}/quarantine", cols)
    return good.unionByName(bad)


def stream_ledger_stats_job(spark, d):
    from lakeport.streaming import landing as S

    work = fresh_dir(spark, "stream-ledger-stats")
    return S.ledger_stats_stream(spark, f"{d}/load_ledger.parquet", f"{work}/stats",
                                 f"{work}/checkpoint", max_bytes_per_trigger=BATCH_BYTES)


def stream_landing_watch_job(spark, d):
    from lakeport.streaming import landing as S

    work = fresh_dir(spark, "stream-landing-watch")
    return S.landing_watch_stream(spark, f"{d}/landed_files.parquet", LISTED_ROOT,
                                  f"{work}/counts", f"{work}/checkpoint", max_bytes_per_trigger=BATCH_BYTES)


def load_warehouse_job(spark, d):
    """Land part as CSV, then append it twice and overwrite it once in a warehouse table."""
    import uuid

    from lakeport.plans.warehouse import load_warehouse

    work = fresh_dir(spark, "load-warehouse")
    root = f"{work}/landing"
    spec = loads.LoadSpec(TableSource(spark, {("tpch", "part"): f"{d}/part.parquet"}), root)
    loads.full_load(spark, spec, tables=[("tpch", "part")])
    target = f"wh.part_{uuid.uuid4().hex[:8]}"
    for step, mode in enumerate(["append", "append", "overwrite"], start=1):
        t = load_warehouse(spark, root, "tpch", "part", target, f"{work}/warehouse", mode)
        # Each step's table is kept as a written snapshot for the report.
        t.withColumn("step_no", F.lit(step).cast("int")).write.parquet(f"{work}/snapshots/step-{step}")
    snaps = spark.read.parquet(f"{work}/snapshots/step-*")
    return snaps.select("step_no", *[c for c in snaps.columns if c != "step_no"])


# ------------------------------------------------------------ scheduled jobs

# Tables the shared table folder can serve, by their source names.
SHARED_TABLES = ("region", "nation", "supplier", "part", "customer", "orders", "lineitem")


def folder_source(spark: SparkSession, d: str, catalog: DataFrame | None = None) -> TableSource:
    """dbo.raw_src from raw_src and tpch.<name> from the shared tables of a folder."""
    tables = {("dbo", "raw_src"): f"{d}/raw_src.parquet"}
    tables.update({("tpch", n): f"{d}/{n}.parquet" for n in SHARED_TABLES})
    return TableSource(spark, tables, catalog=catalog, exact=True)


def load_all_mappings(spark: SparkSession, source: TableSource, rules: DataFrame, catalog: DataFrame,
                      root: str, fmt: str = "csv") -> DataFrame:
    """Run the full load of every valid mapping over the catalog, one run per mapping.

    Selection runs once for all mappings.  Each mapping's ledger rows are
    written together when its run ends; a table the source cannot read is
    recorded as errored and the run goes on.  Returns the runs' statistics.
    """
    picked = selection.select_tables(rules, catalog).select("mapping_id", "schema_name", "table_name").collect()
    by_mapping: dict[int, list[tuple[str, str]]] = {}
    for r in picked:
        by_mapping.setdefault(int(r["mapping_id"]), []).append((r["schema_name"], r["table_name"]))
    book = loads.Ledger(spark, root)
    for mapping_id in sorted(by_mapping):
        spec = loads.LoadSpec(source, root, rules, catalog, mapping_id=mapping_id, format=fmt)
        book.hold()
        try:
            loads.full_load(spark, spec, tables=sorted(set(by_mapping[mapping_id])), ledger=book)
        finally:
            book.flush()
    return ledger.load_stats(book.read())


def load_all_mappings_job(spark, d):
    root = fresh_dir(spark, "all-mappings")
    catalog = table(spark, d, "catalog_tables")
    return load_all_mappings(spark, folder_source(spark, d, catalog), table(spark, d, "selection_rules"),
                             catalog, root)


# Bookmark columns of the tables the folder source serves.
BOOKMARK_COLUMNS = {("dbo", "raw_src"): "src_dts"}


def incremental_all_tables(spark: SparkSession, source: TableSource, history: DataFrame,
                           catalog: DataFrame, root: str, columns: dict[tuple[str, str], str],
                           fmt: str = "parquet") -> DataFrame:
    """For every catalog table with a stored bookmark, load only its rows past it.

    Bookmarks come from ``history`` (a load ledger).  Tables without a known
    bookmark column or that the source cannot read are reported as errored; the
    ledger under ``root`` has the error's text.
    One row per table: its bookmark before and after, state and rows loaded.
    """
    marks = ledger.bookmark_state(history).where(F.col("bookmark").isNotNull())
    base = catalog.where(F.col("table_type") == "BASE TABLE").select("schema_name", "table_name")
    todo = marks.join(base, ["schema_name", "table_name"], "left_semi").collect()
    book = loads.Ledger(spark, root)
    spec = loads.LoadSpec(source, root, format=fmt)
    out = []
    for r in sorted(todo, key=lambda r: (r["schema_name"], r["table_name"])):
        key = (r["schema_name"], r["table_name"])
        col = columns.get(key)
        if col is None:
            out.append((*key, r["bookmark"], None, "errored", None))
            continue
        try:
            res = loads.incremental_load(spark, spec, *key, col, since=r["bookmark"])
        except Exception as exc:  # a source that cannot be read is recorded and the others go on
            book.append([dict(run_id=loads.new_run_id(), schema_name=key[0], table_name=key[1], kind="incremental",
                              state="errored", error=f"{type(exc).__name__}: {exc}")])
            out.append((*key, r["bookmark"], None, "errored", None))
            continue
        if res is None:
            out.append((*key, r["bookmark"], r["bookmark"], "up_to_date", 0))
        else:
            new_mark = ledger.bookmark_state(book.read()).where(
                (F.col("schema_name") == key[0]) & (F.col("table_name") == key[1])).first()
            out.append((*key, r["bookmark"], new_mark["bookmark"] if new_mark else None,
                        res["state"], res["n_rows"]))
    return spark.createDataFrame(
        out, "schema_name string, table_name string, bookmark string, new_bookmark string, "
             "state string, n_rows bigint")


def incremental_all_tables_job(spark, d):
    root = fresh_dir(spark, "incremental-all")
    catalog = table(spark, d, "catalog_tables")
    return incremental_all_tables(spark, folder_source(spark, d, catalog), _ledger(spark, d), catalog,
                                  root, BOOKMARK_COLUMNS)
