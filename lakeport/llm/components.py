"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeport.session import fresh_dir


def _mark(links: DataFrame) -> tuple:
    row = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("u", "v") % 1_000_003).alias("s")).first()
    return row["n"], row["s"]


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `component` (its smallest node) for every node with a link to another one.

    `links` has columns u and v, in either order and possibly repeated.  Rounds
    of two steps hang each node's neighbours on the smallest one it knows, until
    every component is a star.  The number of rounds grows with the logarithm
    of the nodes, and each writes its links to the shared folder, so a lost
    executor costs one round at most.
    """
    spark = links.sparkSession
    links = links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    path = fresh_dir(spark, "links")
    links.write.parquet(f"{path}/0")
    links, turn = spark.read.parquet(f"{path}/0"), 0
    before = _mark(links)
    while True:
        both = links.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        links = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        least = links.groupBy("u").agg(F.min("v").alias("m"))
        hung = links.join(least, "u")
        links = hung.select(F.col("v").alias("u"), F.col("m").alias("v")).unionAll(least.select("u", F.col("m").alias("v"))).where("u != v").distinct()
        turn += 1
        links.write.parquet(f"{path}/{turn}")
        links = spark.read.parquet(f"{path}/{turn}")
        after = _mark(links)
        if after == before:
            break
        before = after
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
