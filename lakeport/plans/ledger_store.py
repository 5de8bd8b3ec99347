"""The append-only load ledger stored beside the landing.

The ledger is a Parquet table at ``<root>/_ledger``.  Each change of a table's
load state appends rows; nothing is ever rewritten.  A landed directory is
visible to readers only once its ``loaded`` row exists, so a crash anywhere
before that row leaves readers on the previous load.

Several streams and jobs may write to one root: each append is a folder of its
own below ``_ledger``.  ``seq`` orders the rows of a writer; rows of two writers
that append at the same moment may share a number.

A run that was taken over has tables with several attempts, numbered in their
paths.  Only the highest attempt of a table in a run can publish it.  The process
that takes a run over writes its attempt's number first, so whatever the
overtaken process still finishes has no effect.

An ``errored`` row after a ``loaded`` one of the same path takes that load back.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEDGER_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("mapping_id", T.LongType()),
    T.StructField("schema_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("run_started_at", T.TimestampNTZType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("schema_json", T.StringType()),
    T.StructField("bookmark", T.StringType()),
    T.StructField("error", T.StringType()),
])


def now() -> dt.datetime:
    """Zone-less UTC clock time."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def attempt_number(path: Column) -> Column:
    """The number of the attempt that a landing path belongs to; 0 without one."""
    return F.coalesce(F.regexp_extract(path, r"/attempt=(\d+)$", 1).try_cast("int"), F.lit(0))


class Ledger:
    """Append-only ledger of one landing root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.path = f"{self.root}/_ledger"
        self._lock = threading.Lock()
        self._next_seq: int | None = None
        self._pending: list[tuple] | None = None
        self._deferred: list[dict] = []

    def defer(self, rows: list[dict]) -> None:
        """Stage rows to be written with the next append, in one file and in order.

        Used for a run's queued rows, which need not reach storage before
        its first table starts loading.
        """
        at = now()
        with self._lock:
            self._deferred = [*self._deferred, *({"recorded_at": at, **r} for r in rows)]

    def hold(self) -> None:
        """Collect appended rows in memory until :meth:`flush` writes them in one file.

        Safe for publication: a held ``loaded`` row is written after its files,
        so a crash before the flush leaves those files unpublished.
        """
        self._pending = []

    def flush(self) -> None:
        if self._deferred:
            self.append([])
        with self._lock:
            rows, self._pending = self._pending, None
            if rows:
                self._write(rows)

    def _write(self, rows: list[tuple]) -> None:
        (
            self.spark.createDataFrame(rows, LEDGER_SCHEMA)
            .coalesce(1)
            .write.parquet(f"{self.path}/{uuid.uuid4().hex}")
        )

    def exists(self) -> bool:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(path))

    def rows(self) -> DataFrame:
        """All rows as they were written."""
        if not self.exists():
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).option("recursiveFileLookup", "true").parquet(self.path)

    def read(self) -> DataFrame:
        """The rows that count: without ``loaded`` rows of attempts that were overtaken or taken back."""
        attempt = attempt_number(F.col("path"))
        newest = F.max(attempt).over(Window.partitionBy("run_id", "schema_name", "table_name"))
        failed = F.max(F.when(F.col("state") == "errored", F.col("seq"))).over(Window.partitionBy("run_id", "schema_name", "table_name", "path"))
        void = (F.col("state") == "loaded") & ((attempt < F.col("newest")) | F.coalesce(F.col("failed") > F.col("seq"), F.lit(False)))
        return self.rows().withColumn("newest", newest).withColumn("failed", failed).where(~void).drop("newest", "failed")

    def _seq_start(self) -> int:
        if self._next_seq is None:
            top = self.rows().agg(F.max("seq")).first()[0]
            self._next_seq = (top or 0) + 1
        return self._next_seq

    def append(self, rows: list[dict]) -> list[int]:
        """Append rows (dicts of ledger columns); assigns seq and recorded_at."""
        with self._lock:
            deferred, self._deferred = self._deferred, []
            rows = [*deferred, *rows]
            if not rows:
                return []
            seq = self._seq_start()
            stamped = []
            for i, r in enumerate(rows):
                row = {f.name: r.get(f.name) for f in LEDGER_SCHEMA.fields}
                row["seq"] = seq + i
                row["recorded_at"] = row["recorded_at"] or now()
                stamped.append(tuple(row[f.name] for f in LEDGER_SCHEMA.fields))
            if self._pending is not None:
                self._pending.extend(stamped)
            else:
                self._write(stamped)
            self._next_seq = seq + len(rows)
            return [seq + i for i in range(len(rows))]
