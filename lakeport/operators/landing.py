"""Reports over the landing area's object listing.

The listing (path, length, modification_time) may hold millions of objects,
with one run directory of a big table holding a large share of them.  Every
report therefore aggregates the listing per parent directory first (map-side
partial aggregation absorbs hot directories) and only then joins the small
per-directory result to the published loads of the ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeport.operators import ledger as L

SMALL_FILE_BYTES = 1_048_576


def parent_dir(path: Column) -> Column:
    """Everything before the last slash."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def base_name(path: Column) -> Column:
    """Everything after the last slash."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def is_part_file(path: Column) -> Column:
    """A data file written by a Spark job: its name starts with 'part-'."""
    return base_name(path).startswith("part-")


def published_dirs(ledger: DataFrame) -> DataFrame:
    """Published loads with their directory (the path of their loaded row)."""
    return L.published_loads(ledger).select(
        "schema_name", "table_name", "run_id", "kind", "format", "n_rows", "seq",
        F.col("path").alias("dir"),
    )


def part_files(files: DataFrame) -> DataFrame:
    """Part files of the listing with their parent directory."""
    return files.where(is_part_file(F.col("path"))).select(
        parent_dir(F.col("path")).alias("dir"), "length", "modification_time"
    )


def per_dir(files: DataFrame) -> DataFrame:
    """Per directory: part files, bytes, small files and a _SUCCESS marker."""
    name = base_name(F.col("path"))
    part = name.startswith("part-")
    return files.groupBy(parent_dir(F.col("path")).alias("dir")).agg(
        F.count_if(part).alias("n_files"),
        F.coalesce(F.sum(F.when(part, F.col("length"))), F.lit(0)).cast("bigint").alias("bytes"),
        F.count_if(part & (F.col("length") < SMALL_FILE_BYTES)).alias("n_small"),
        F.bool_or(name == "_SUCCESS").alias("has_success"),
    )


def landing_inventory(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per published load: its part files and their bytes (0 and 0 when none)."""
    d = per_dir(files)
    return published_dirs(ledger).join(d, "dir", "left").select(
        "schema_name", "table_name", "run_id",
        F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
    )


def inventory_vs_ledger(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Published loads without part files or without a _SUCCESS marker."""
    j = published_dirs(ledger).join(per_dir(files), "dir", "left")
    no_parts = j.where(
        (F.coalesce("n_files", F.lit(0)) == 0) & (F.col("n_rows") > 0)
    ).select("schema_name", "table_name", "run_id", F.lit("no_part_files").alias("issue"), "n_rows")
    no_marker = j.where(~F.coalesce("has_success", F.lit(False))).select(
        "schema_name", "table_name", "run_id", F.lit("no_success_marker").alias("issue"), "n_rows"
    )
    return no_parts.unionByName(no_marker)


def small_files_report(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per published load with part files: count, small ones, mean size."""
    d = per_dir(files).where(F.col("n_files") > 0)
    return published_dirs(ledger).join(d, "dir").select(
        "schema_name", "table_name", "run_id",
        F.col("n_files").cast("bigint").alias("n_files"),
        F.col("n_small").cast("bigint").alias("n_small"),
        (F.col("bytes") / F.col("n_files")).cast("double").alias("avg_bytes"),
    )


def storage_by_schema(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Landed bytes by schema and format, schema subtotals and a grand total."""
    # Aggregate per directory first, then roll up the small joined result; the
    # total row comes from a global aggregate so it exists even when nothing
    # is landed.
    d = per_dir(files).where(F.col("n_files") > 0).select("dir", "n_files", "bytes")
    j = published_dirs(ledger).select("dir", "schema_name", "format").join(d, "dir")
    rolled = (
        j.rollup("schema_name", "format")
        .agg(
            F.sum("n_files").cast("bigint").alias("n_files"),
            F.sum("bytes").cast("bigint").alias("bytes"),
            F.grouping_id().alias("gid"),
        )
        .where(F.col("gid") < 3)
        .select(
            F.when(F.col("gid") == 0, "schema_format").otherwise("schema").alias("level"),
            "schema_name", "format", "n_files", "bytes",
        )
    )
    total = j.agg(
        F.coalesce(F.sum("n_files"), F.lit(0)).cast("bigint").alias("n_files"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
    ).select(
        F.lit("total").alias("level"),
        F.lit(None).cast("string").alias("schema_name"),
        F.lit(None).cast("string").alias("format"),
        "n_files", "bytes",
    )
    return rolled.unionByName(total)


def landing_growth(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Bytes added per month by published part files, with the running total."""
    from pyspark.sql import Window

    month = F.trunc("modification_time", "month").alias("month")
    per_dir_month = part_files(files).groupBy("dir", month).agg(
        F.count(F.lit(1)).alias("n"), F.sum("length").alias("b")
    )
    dirs = published_dirs(ledger).select("dir")
    monthly = per_dir_month.join(dirs, "dir").groupBy("month").agg(
        F.sum("n").cast("bigint").alias("n_files"),
        F.sum("b").cast("bigint").alias("bytes_added"),
    )
    # One row per month: a global running sum over this small table is cheap.
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "month", "n_files", "bytes_added",
        F.sum("bytes_added").over(running).cast("bigint").alias("cumulative_bytes"),
    )


def orphan_files(files: DataFrame, ledger: DataFrame, root: str) -> DataFrame:
    """Objects that belong to no published load, with the reason."""
    root = root.rstrip("/")
    dirs = published_dirs(ledger).select("dir").distinct()
    path = F.col("path")
    placeholder = (F.col("length") == 0) & path.endswith("/")
    under_ledger = path.startswith(f"{root}/_ledger/")
    # A load's stored schema lies in a folder of its own beside the part files.
    folder = F.regexp_replace(parent_dir(path), r"/_schema\z", "")
    candidates = files.where(~placeholder & ~under_ledger).withColumn("dir", folder)
    loose = candidates.join(dirs, "dir", "left_anti")
    run_dir = F.regexp_extract(path, r"^(.*/run=[^/]*(?:/attempt=[^/]*)?)/", 1)
    with_run = loose.withColumn("run_dir", run_dir)
    published_run = dirs.select(F.col("dir").alias("run_dir"), F.lit(True).alias("is_pub"))
    j = with_run.join(published_run, "run_dir", "left")
    reason = (
        F.when(path.contains("/_temporary/"), F.lit("temporary"))
        .when((F.col("run_dir") != "") & F.col("is_pub").isNull(), F.lit("unpublished_run"))
        .otherwise(F.lit("stray"))
    )
    return j.select("path", "length", reason.alias("reason"))


def landed_part_counts(files: DataFrame, root: str) -> DataFrame:
    """Part files and bytes per schema and table, read from the path itself.

    Counts objects ``root/SCHEMA/TABLE/run=RUN/part-*``, also in a folder
    ``attempt=N`` of the run, whether published or not; anything deeper (such as ``_temporary``) does not match.
    """
    import re

    pattern = "^" + re.escape(root.rstrip("/")) + r"/([^/]+)/([^/]+)/run=[^/]+/(?:attempt=[^/]+/)?(part-[^/]*)$"
    m = files.select(
        F.regexp_extract("path", pattern, 1).alias("schema_name"),
        F.regexp_extract("path", pattern, 2).alias("table_name"),
        F.regexp_extract("path", pattern, 3).alias("name"),
        "length",
    ).where(F.col("name") != "")
    return m.groupBy("schema_name", "table_name").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("length").cast("bigint").alias("bytes")
    )
