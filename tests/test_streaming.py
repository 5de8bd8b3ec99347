"""Streaming jobs give the batch answer whatever the arrival order and batch sizes."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from lakeport import jobs
from lakeport.operators import ledger as L
from lakeport.operators.landing import landed_part_counts
from lakeport.session import fresh_dir
from lakeport.streaming import landing as S


def _rows(df):
    out = []
    for r in df.collect():
        out.append(tuple(round(v, 6) if isinstance(v, float) else v for v in r))
    return Counter(out)


def test_ledger_stats_stream_equals_batch_with_late_and_repeated_rows(spark, sf001):
    ledger = spark.read.parquet(f"{sf001}/load_ledger.parquet")
    work = fresh_dir(spark, "t-stream-stats")
    # Arrival in reverse seq order, in five files, with every tenth row sent twice.
    arriving = ledger.unionByName(ledger.where(F.col("seq") % 10 == 0)).withColumn(
        "part", F.pmod(F.col("seq"), F.lit(5)))
    for k in range(5):
        arriving.where(F.col("part") == k).drop("part").orderBy(F.desc("seq")).coalesce(1).write.parquet(
            f"{work}/in/f{k}")
    got = S.ledger_stats_stream(spark, f"{work}/in/*", f"{work}/out", f"{work}/cp", max_files_per_trigger=1)
    assert _rows(got) == _rows(L.load_stats(ledger))


def test_land_stream_restart_lands_each_file_once(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/raw_src.parquet")
    work = fresh_dir(spark, "t-stream-restart")
    raw.where("empid % 2 = 0").coalesce(1).write.parquet(f"{work}/in/a")
    S.land_stream(spark, f"{work}/in/*", raw.schema, f"{work}/land", f"{work}/cp")
    raw.where("empid % 2 = 1 OR empid IS NULL").coalesce(1).write.parquet(f"{work}/in/b")
    S.land_stream(spark, f"{work}/in/*", raw.schema, f"{work}/land", f"{work}/cp")
    S.land_stream(spark, f"{work}/in/*", raw.schema, f"{work}/land", f"{work}/cp")
    assert Counter(S.read_stream_landing(spark, f"{work}/land").collect()) == Counter(raw.collect())


def test_streamed_batches_are_published_loads(spark, sf0001):
    from lakeport.sources.landed import read_published

    raw = spark.read.parquet(f"{sf0001}/raw_src.parquet")
    work = fresh_dir(spark, "t-stream-publish")
    for k in range(3):
        raw.where(F.pmod(F.coalesce(F.col("empid"), F.lit(0)), F.lit(3)) == k).coalesce(1).write.parquet(
            f"{work}/in/f{k}")
    S.land_stream_published(spark, f"{work}/in/*", raw.schema, f"{work}/lake", "dbo", "raw_src",
                            f"{work}/cp", max_files_per_trigger=1)
    S.land_stream_published(spark, f"{work}/in/*", raw.schema, f"{work}/lake", "dbo", "raw_src", f"{work}/cp")
    assert Counter(read_published(spark, f"{work}/lake", "dbo", "raw_src").collect()) == Counter(raw.collect())


def test_streams_with_their_own_checkpoints_land_all_rows(spark, sf0001):
    from lakeport.session import fresh_dir
    from lakeport.sources.landed import read_published

    work = fresh_dir(spark, "two-streams")
    raw = spark.read.parquet(f"{sf0001}/raw_src.parquet")
    parts = raw.limit(100), raw.limit(70)
    for i, part in enumerate(parts):
        # A table that Spark writes is a directory, whatever its name ends in.
        part.write.parquet(f"{work}/in{i}.parquet")
        S.land_stream_published(spark, f"{work}/in{i}.parquet", raw.schema, f"{work}/lake", "dbo", "raw_src", f"{work}/cp{i}")
        S.land_stream_published(spark, f"{work}/in{i}.parquet", raw.schema, f"{work}/lake", "dbo", "raw_src", f"{work}/cp{i}")
    assert read_published(spark, f"{work}/lake", "dbo", "raw_src").count() == 170


def _many_files(table, path, n):
    table.repartition(n).write.parquet(path)
    return path


def _batches(spark, out):
    return spark.read.parquet(out).select("epoch").distinct().count()


def test_many_small_ledger_files_share_a_batch(spark, sf0001, monkeypatch):
    ledger = spark.read.parquet(f"{sf0001}/load_ledger.parquet")
    folder = fresh_dir(spark, "t-small-files")
    _many_files(ledger, f"{folder}/load_ledger.parquet", 6)
    work = fresh_dir(spark, "t-small-files-out")
    monkeypatch.setattr(jobs, "fresh_dir", lambda *_: work)
    assert _rows(jobs.stream_ledger_stats_job(spark, folder)) == _rows(L.load_stats(ledger))
    assert _batches(spark, f"{work}/stats") == 1


def test_many_small_listing_files_share_a_batch(spark, sf0001, monkeypatch):
    files = spark.read.parquet(f"{sf0001}/landed_files.parquet")
    folder = fresh_dir(spark, "t-small-listings")
    _many_files(files, f"{folder}/landed_files.parquet", 6)
    work = fresh_dir(spark, "t-small-listings-out")
    monkeypatch.setattr(jobs, "fresh_dir", lambda *_: work)
    assert _rows(jobs.stream_landing_watch_job(spark, folder)) == _rows(landed_part_counts(files, jobs.LISTED_ROOT))
    assert _batches(spark, f"{work}/counts") == 1
