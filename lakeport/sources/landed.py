"""Reading landed tables back, always with the schema stored at load time."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeport.operators import ledger as L
from lakeport.operators.schema import evolve_union
from lakeport.operators.sinks import LOAD_DIALECT, CsvDialect, read_landing
from lakeport.plans.ledger_store import Ledger


def schema_of(schema_json: str) -> T.StructType:
    return T.StructType.fromJson(json.loads(schema_json))


def scan_landed(spark: SparkSession, path: str, fmt: str, schema_json: str,
                dialect: CsvDialect = LOAD_DIALECT) -> DataFrame:
    """Read one landed directory as a typed table with its stored schema."""
    return read_landing(spark, path, fmt, schema_of(schema_json), dialect)


def visible_loads(ledger: DataFrame, schema_name: str, table_name: str) -> list:
    """The loads a reader sees, oldest first (small: one base and its increments)."""
    v = L.visible_loads(ledger).where(
        (F.col("schema_name") == schema_name) & (F.col("table_name") == table_name)
    )
    return sorted(v.select("run_id", "seq", "kind", "path", "format", "schema_json", "bookmark", "n_rows").collect(),
                  key=lambda r: r["seq"])


def read_loads(spark: SparkSession, loads: list, tag: str | None = None,
               dialect: CsvDialect = LOAD_DIALECT) -> DataFrame:
    """Combine landed loads (oldest first) into one table.

    With ``tag``, each row carries the 1-based number of the load it came
    from.  Loads with different schemas go through schema evolution.
    """
    if not loads:
        raise ValueError("no published load to read")
    frames = []
    if tag:
        for i, r in enumerate(loads, start=1):
            df = scan_landed(spark, r["path"], r["format"], r["schema_json"], dialect)
            frames.append(df.withColumn(tag, F.lit(i).cast("int")))
    else:
        # Loads sharing a format and schema are read by one scan over all
        # their directories, so a long run of increments stays one scan.
        groups: dict[tuple[str, str], list[str]] = {}
        newest: dict[tuple[str, str], int] = {}
        for i, r in enumerate(loads):
            key = (r["format"], r["schema_json"])
            groups.setdefault(key, []).append(r["path"])
            newest[key] = i
        # Oldest group first, so the newest schema decides what is deprecated.
        for key in sorted(groups, key=newest.get):
            frames.append(read_landing(spark, groups[key], key[0], schema_of(key[1]), dialect))
    if all(f.schema == frames[0].schema for f in frames):
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out
    return evolve_union(frames)


def read_published(spark: SparkSession, root: str, schema_name: str, table_name: str,
                   dialect: CsvDialect = LOAD_DIALECT) -> DataFrame:
    """A landed table as its readers see it: newest full load plus later increments."""
    ledger = Ledger(spark, root).read()
    return read_loads(spark, visible_loads(ledger, schema_name, table_name), dialect=dialect)


def read_together(spark: SparkSession, root: str, tables: list[tuple[str, str]],
                  dialect: CsvDialect = LOAD_DIALECT) -> list[DataFrame]:
    """Several landed tables as of one moment, so that tables published together are read together."""
    ledger = Ledger(spark, root).read()  # its files are listed here, once
    return [read_loads(spark, visible_loads(ledger, *t), dialect=dialect) for t in tables]


def read_full_loads(spark: SparkSession, root: str, schema_name: str, table_name: str,
                    dialect: CsvDialect = LOAD_DIALECT) -> DataFrame:
    """The rows of all published full loads of a table, also of replaced ones whose files are still there."""
    published = L.published_loads(Ledger(spark, root).read()).where(
        (F.col("schema_name") == schema_name) & (F.col("table_name") == table_name) & (F.col("kind") == "full"))
    return read_loads(spark, published.orderBy("seq").collect(), dialect=dialect)


def register_view(spark: SparkSession, root: str, schema_name: str, table_name: str,
                  view: str | None = None) -> DataFrame:
    """Expose a landed table to SQL under ``view`` (default: its table name)."""
    df = read_published(spark, root, schema_name, table_name)
    df.createOrReplaceTempView(view or table_name)
    return df


def file_inventory(spark: SparkSession, root: str, dialect: CsvDialect = LOAD_DIALECT) -> DataFrame:
    """Every part file of every load under ``root`` that readers see, with bytes and rows.

    Files are listed without reading their content (one listing over all
    published directories); rows are counted per file from the data, so a
    header-only file reports zero rows.  Only visible loads are looked at, so
    files of failed attempts, placeholders and replaced loads, whose
    directories may be gone, never appear.
    """
    pub = L.visible_loads(Ledger(spark, root).read()).select(
        "schema_name", "table_name", "run_id", "path", "format", "schema_json").collect()
    if not pub:
        return spark.createDataFrame(
            [], "schema_name string, table_name string, run_id string, path string, bytes bigint, n_rows bigint")
    loads_df = spark.createDataFrame(
        [(r["schema_name"], r["table_name"], r["run_id"], r["path"]) for r in pub],
        "schema_name string, table_name string, run_id string, dir string")
    listing = (
        spark.read.format("binaryFile").option("pathGlobFilter", "part-*")
        .load([r["path"] for r in pub])
        .select("path", F.col("_metadata.file_path").alias("uri"), F.col("length").alias("bytes"),
                F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("file_dir"))
    )
    groups: dict[tuple[str, str], list[str]] = {}
    for r in pub:
        groups.setdefault((r["format"], r["schema_json"]), []).append(r["path"])
    counts = None
    for (fmt, schema_json), paths in groups.items():
        c = (
            read_landing(spark, paths, fmt, schema_of(schema_json), dialect)
            .select(F.col("_metadata.file_path").alias("uri"))
            .groupBy("uri").agg(F.count(F.lit(1)).alias("n"))
        )
        counts = c if counts is None else counts.unionByName(c)
    # Directory strings in the ledger and in the listing may differ in their
    # URI form (file:/x against /x), so they are matched by their path part.
    norm = F.regexp_replace(F.col("file_dir"), r"^file:(//)?", "")
    with_dir = listing.withColumn("dir_key", norm)
    loads_df = loads_df.withColumn("dir_key", F.regexp_replace("dir", r"^file:(//)?", ""))
    return (
        with_dir.join(loads_df, "dir_key")
        .join(counts, "uri", "left")
        .select("schema_name", "table_name", "run_id", "path", "bytes",
                F.coalesce("n", F.lit(0)).cast("bigint").alias("n_rows"))
    )
