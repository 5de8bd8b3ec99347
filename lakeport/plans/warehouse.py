"""Bulk loads of landed tables into warehouse tables.

A warehouse table is a view over a catalog table of Parquet files.  Each load is a
partition of that table, so an append shows all of its rows at once.  When a load
replaces all rows, or brings new or wider columns, a new catalog table takes the
files that are still valid, without copying them, and the view is pointed at it
by one change.  Readers therefore see either the old columns and rows or the new
ones.  Earlier catalog tables and their files stay.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeport.operators.schema import conform_to, merge_schemas, widens
from lakeport.sources.landed import read_published

# The view's property that names its catalog table, and the column that tells loads apart.
FILES_TABLE = "lakeport.files"
LOAD = "__load"


def merged_schema(table: T.StructType, rows: T.StructType) -> T.StructType:
    """The table's columns after a load of ``rows``, matched by name.

    New columns are added, types widen where no value is lost, and columns that
    the rows lack stay with the comment 'deprecated'.  Any other change of type
    raises ``SchemaConflict``.  Rows of a narrower type fit without a change.
    """
    known = {f.name.lower(): f for f in table}
    taken = [T.StructField(f.name, old.dataType) if (old := known.get(f.name.lower())) and widens(f.dataType.typeName(), old.dataType.typeName()) else f for f in rows]
    merged = merge_schemas([table, T.StructType(taken)])
    return T.StructType([T.StructField(f.name, f.dataType, True, {"comment": "deprecated"} if f.metadata.get("deprecated") and f.name.lower() not in {r.name.lower() for r in rows} else {}) for f in merged])


def _quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def load_warehouse(spark: SparkSession, root: str, schema_name: str, table_name: str,
                   target: str, location: str, mode: str = "append") -> DataFrame:
    """Load a landed table (read through its ledger) into warehouse table ``target``.

    Columns match by name and follow ``merged_schema``.  ``location`` is the
    folder that holds the table's files, the same for each load.  The table is
    created on the first load; a name that something else has is refused.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    rows = read_published(spark, root, schema_name, table_name)
    if "." in target:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{target.split('.')[0]}`")
    before = files = None
    if spark.catalog.tableExists(target):
        properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {_quoted(target)}").collect()}
        if FILES_TABLE not in properties:
            raise ValueError(f"{target} exists and is not a warehouse table of this library")
        before, files = spark.table(target).schema, properties[FILES_TABLE]
    schema = merged_schema(before if before is not None else T.StructType(), rows.schema)
    load = uuid.uuid4().hex[:12]
    conform_to(rows, schema).write.parquet(f"{location.rstrip('/')}/{LOAD}={load}")
    if mode == "append" and before == schema:
        spark.sql(f"ALTER TABLE {_quoted(files)} ADD PARTITION ({LOAD}='{load}')")
        spark.catalog.refreshTable(target)
        return spark.table(target)
    loads = [load]
    if files and mode == "append":
        loads += [r["partition"].split("=")[1] for r in spark.sql(f"SHOW PARTITIONS {_quoted(files)}").collect()]
    version = f"{target}_{load}"
    columns = [f"`{f.name}` {f.dataType.simpleString()}" + (" COMMENT 'deprecated'" if f.metadata else "") for f in schema]
    place = location.rstrip("/").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {_quoted(version)} ({', '.join(columns)}, {LOAD} string) USING parquet PARTITIONED BY ({LOAD}) LOCATION '{place}'")
    spark.sql(f"ALTER TABLE {_quoted(version)} ADD " + " ".join(f"PARTITION ({LOAD}='{x}')" for x in loads))
    names = ", ".join(f"`{f.name}`" for f in schema)
    spark.sql(f"CREATE OR REPLACE VIEW {_quoted(target)} TBLPROPERTIES ('{FILES_TABLE}'='{version}') AS SELECT {names} FROM {_quoted(version)}")
    return spark.table(target)
