"""The history of a table, built from its repeated full loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def row_history(loads: DataFrame, at: str) -> DataFrame:
    """Each version of a row with its validity.

    ``loads`` holds the rows of several full loads, told apart by the load
    timestamp in column ``at``.  One row comes out for every unbroken series of
    loads that hold the same row: its columns, ``valid_from`` (the series' first
    load) and ``valid_to`` (the load after it, NULL if there is none).  Rows are
    the same when all other columns are; NULL equals NULL.  A row that goes
    missing and returns starts a new series.  Copies of a row within a load
    count as one.
    """
    columns = [c for c in loads.columns if c != at]
    # One value for each load of the table, not for each row.
    times = F.array(*[F.lit(r[0]) for r in loads.select(at).distinct().orderBy(at).collect()]).cast(T.ArrayType(loads.schema[at].dataType))
    seen = loads.groupBy(*columns).agg(F.collect_set(at).alias("__seen"))
    absent = F.filter(times, lambda t: ~F.array_contains("__seen", t))

    def starts(t):
        before = F.array_max(F.filter(times, lambda x: x < t))
        return before.isNull() | ~F.array_contains("__seen", F.coalesce(before, t))

    series = seen.withColumn("__absent", absent).withColumn("valid_from", F.explode(F.filter("__seen", starts)))
    ends = F.array_min(F.filter("__absent", lambda t: t > F.col("valid_from")))
    return series.select(*[F.col(f"`{c}`") for c in columns], "valid_from", ends.alias("valid_to"))
