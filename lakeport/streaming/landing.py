"""Structured Streaming jobs: landing, conforming and live statistics.

Every query keeps a checkpoint, so a restart continues where the last
committed micro-batch ended.  Landings use the file sink, exactly once through
its commit log.  Running statistics write each epoch's complete result as a
snapshot of its own, and readers take the newest one; nothing is overwritten.  Jobs run
with ``availableNow`` triggers: they consume what has arrived and stop, which
suits scheduled runs; the same queries run continuously with another trigger.

A micro-batch takes ``max_files_per_trigger`` files or about ``max_bytes_per_trigger``
bytes.  Each batch of a running statistic costs the same however few rows it has, so
many small files should share one.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeport.functions import conform as C
from lakeport.operators import landing as LF
from lakeport.operators import ledger as L


def _reader(spark: SparkSession, schema: T.StructType, source: str, max_files_per_trigger: int | None,
            max_bytes_per_trigger: int | None = None):
    """A file stream over ``source``: a directory, or one file of a directory.

    A file source watches directories; a single file is watched through its
    directory with a name filter.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    folder, _, name = source.rstrip("/").rpartition("/")
    if name.endswith(".parquet") and _is_file(spark, schema, source):
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def _is_file(spark: SparkSession, schema: T.StructType, source: str) -> bool:
    """Whether ``source`` is one file; Spark itself writes a table as a directory of part files."""
    files = spark.read.schema(schema).parquet(source).inputFiles()
    return len(files) == 1 and unquote(files[0]).endswith("/" + source.rstrip("/").rpartition("/")[2])


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def land_stream(spark: SparkSession, source: str, schema: T.StructType, landing: str,
                checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Append every file arriving under ``source`` to a Parquet landing."""
    reader = _reader(spark, schema, source, max_files_per_trigger)
    q = (
        reader
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", landing)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)


def read_stream_landing(spark: SparkSession, landing: str) -> DataFrame:
    """The committed files of a streaming landing (its commit log decides)."""
    return spark.read.parquet(landing)


def conform_stream(spark: SparkSession, source: str, schema: T.StructType, fields: list[str],
                   keep: tuple[str, ...], landing: str, quarantine: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Conform rows as they arrive: good rows to the landing, bad ones to quarantine.

    Each output is a file sink with its own checkpoint, so each commits every
    micro-batch exactly once and nothing is ever overwritten.
    """
    queries = []
    for path, good, name in ((landing, True, "landing"), (quarantine, False, "quarantine")):
        conformed = C.conform(_reader(spark, schema, source, max_files_per_trigger), fields, keep=keep)
        rejected = F.col("reject_reason").isNotNull()
        q = (
            conformed.where(~rejected if good else rejected)
            .writeStream.format("parquet")
            .option("checkpointLocation", f"{checkpoint}/{name}")
            .option("path", path)
            .outputMode("append")
            .trigger(availableNow=True)
            .start()
        )
        queries.append(q)
    for q in queries:
        _run(q)


def read_batches(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The committed rows of a streaming file sink."""
    return spark.read.parquet(path).select(*columns)


def _write_snapshot(batch: DataFrame, out: str, batch_id: int) -> None:
    """Write one epoch's complete result into a directory of its own attempt.

    A replayed epoch writes a second, identical snapshot beside the first
    instead of replacing it, so nothing is deleted.
    """
    batch.write.parquet(f"{out}/epoch={batch_id}/attempt={uuid.uuid4().hex[:12]}")


def _latest_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """The newest epoch's committed snapshot (one attempt if it was replayed)."""
    snaps = spark.read.parquet(out)
    last = snaps.where(F.col("epoch") == snaps.select(F.max("epoch")).scalar())
    one = last.where(F.col("attempt") == last.select(F.min("attempt")).scalar())
    return one.drop("epoch", "attempt")


def ledger_stats_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Keep per-run load statistics current while ledger rows arrive.

    The stream keeps one state row per run and table with aggregates that a
    repeated row cannot change (latest by seq, min and max), so arrival order
    and duplicates do not matter.  Each micro-batch turns the complete table
    state into run statistics and writes them as a snapshot for its epoch.
    """
    from lakeport.plans.ledger_store import LEDGER_SCHEMA

    reader = _reader(spark, LEDGER_SCHEMA, source, max_files_per_trigger, max_bytes_per_trigger)
    per_table = L.per_run_table_state(reader)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _write_snapshot(L.run_stats(batch), out, batch_id)

    q = (
        per_table.writeStream.outputMode("complete").foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return _latest_snapshot(spark, out)


LISTING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("modification_time", T.TimestampNTZType()),
])


def landing_watch_stream(spark: SparkSession, source: str, root: str, out: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Keep part-file counts and bytes per landed table while the listing streams in."""
    reader = _reader(spark, LISTING_SCHEMA, source, max_files_per_trigger, max_bytes_per_trigger)
    counts = LF.landed_part_counts(reader, root)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _write_snapshot(batch, out, batch_id)

    q = (
        counts.writeStream.outputMode("complete").foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return _latest_snapshot(spark, out)


def land_stream_published(spark: SparkSession, source: str, schema: T.StructType, root: str,
                          schema_name: str, table_name: str, checkpoint: str, fmt: str = "parquet",
                          max_files_per_trigger: int | None = None, extra: dict[str, str] | None = None,
                          after_publish: Callable[[int], None] | None = None) -> None:
    """Land a file stream as incremental loads that the ledger publishes.

    Each micro-batch becomes one incremental load whose run id names the stream
    (by the id in its checkpoint) and the batch, so batch readers of the landing (``read_published``) see streamed
    rows like any other load.  A replayed batch whose load is already
    published is skipped, which makes the ledger the exactly-once commit log.
    Several streams may land in one table at the same time, each with its own
    checkpoint; ``extra`` adds columns of fixed text, such as the feed's name.
    ``after_publish`` is called with the number of each batch once it is visible.
    """
    from lakeport.plans import loads
    from lakeport.plans.ledger_store import Ledger

    spec = loads.LoadSpec(source=None, root=root, format=fmt)  # rows come from the stream

    def publish(batch: DataFrame, batch_id: int) -> None:
        stream = json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]
        run = f"stream-{stream}-{batch_id}-"
        done = L.published_loads(Ledger(spark, root).read()).where(
            (F.col("schema_name") == schema_name) & (F.col("table_name") == table_name)
            & (F.col("kind") == "incremental") & F.col("run_id").startswith(run)
        )
        if not done.isEmpty():
            return
        rows = batch.withColumns({c: F.lit(v) for c, v in (extra or {}).items()})
        result = loads.append_increment(spark, spec, schema_name, table_name, rows, run_id=run + uuid.uuid4().hex[:8])
        if result["state"] != "loaded":
            raise RuntimeError(result.get("error"))
        if after_publish is not None:
            after_publish(batch_id)

    q = (
        _reader(spark, schema, source, max_files_per_trigger)
        .writeStream.foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
