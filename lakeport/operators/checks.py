"""Checks and profiles of source and landed tables.

Tables are multisets of nullable rows with no key, so comparisons group on
every column (NULL equals NULL, text compares byte for byte, which is code
point order).  Group-bys aggregate map-side first, so a hot value such as a
placeholder id that holds a large share of the rows never lands in one task
whole.  Table-wide totals enter as scalar subqueries, not joins.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _tagged(source: DataFrame, landed: DataFrame) -> DataFrame:
    cols = source.columns
    return source.select(*cols, F.lit(1).alias("__side")).unionByName(
        landed.select(*cols, F.lit(-1).alias("__side"))
    )


def reconcile(source: DataFrame, landed: DataFrame, delta: str = "delta") -> DataFrame:
    """Distinct rows whose count differs between source and landed copy.

    ``delta`` is the source count minus the landed count: positive means
    missing from the landed copy, negative means extra or changed there.
    """
    cols = source.columns
    return (
        _tagged(source, landed)
        .groupBy(*cols)
        .agg(F.sum("__side").cast("bigint").alias(delta))
        .where(F.col(delta) != 0)
    )


# Copies of one row that a task makes at most.
COPIES_PER_TASK = 1 << 16


def _repeated(rows: DataFrame, times: str) -> DataFrame:
    """Each row as often as its column ``times`` says; many copies of one row are made by many tasks."""
    columns = [F.col(f"`{c}`") for c in rows.columns if c != times]
    few = rows.where(F.col(times) <= COPIES_PER_TASK)
    many = rows.where(F.col(times) > COPIES_PER_TASK).withColumn("__from", F.explode(F.sequence(F.lit(0).cast("long"), F.col(times) - 1, F.lit(COPIES_PER_TASK).cast("long"))))
    dealt = many.withColumn(times, F.least(F.col(times) - F.col("__from"), F.lit(COPIES_PER_TASK))).repartition("__from").drop("__from")
    return few.unionByName(dealt).where(F.col(times) > 0).withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col(times)))).select(*columns)


def row_counts(source: DataFrame, landed: DataFrame) -> DataFrame:
    """Each distinct row with the number of times the source (``__s``) and the copy (``__c``) hold it."""
    both = source.withColumn("__in", F.lit(1)).unionByName(landed.select(*source.columns).withColumn("__in", F.lit(0)))
    return both.groupBy(*source.columns).agg(F.sum("__in").alias("__s"), F.sum(1 - F.col("__in")).alias("__c"))


def common_rows(counts: DataFrame) -> DataFrame:
    """The rows that a landed copy rightly holds, from its ``row_counts``: each as often as in both tables."""
    return _repeated(counts.withColumn("__n", F.least("__s", "__c")).drop("__s", "__c"), "__n")


def missing_rows(counts: DataFrame) -> DataFrame:
    """The rows that a landed copy lacks, from its ``row_counts``: each as often as the source has it more."""
    return _repeated(counts.withColumn("__n", F.col("__s") - F.col("__c")).drop("__s", "__c"), "__n")


def verify_copy(source: DataFrame, landed: DataFrame, table_name: str) -> DataFrame:
    """One row: row counts, missing and extra rows, and whether the copy is exact."""
    cols = source.columns
    per_row = _tagged(source, landed).groupBy(*cols).agg(
        F.count_if(F.col("__side") == 1).alias("s"),
        F.count_if(F.col("__side") == -1).alias("l"),
    )
    d = F.col("s") - F.col("l")
    out = per_row.agg(
        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce(F.sum("l"), F.lit(0)).cast("bigint").alias("landed_rows"),
        F.coalesce(F.sum(F.greatest(d, F.lit(0))), F.lit(0)).cast("bigint").alias("missing_rows"),
        F.coalesce(F.sum(F.greatest(-d, F.lit(0))), F.lit(0)).cast("bigint").alias("extra_rows"),
    )
    return out.select(
        F.lit(table_name).alias("table_name"), "*",
        ((F.col("missing_rows") == 0) & (F.col("extra_rows") == 0)).alias("verified"),
    )


def row_count(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _as_text_pairs(df: DataFrame, columns: list[str]) -> DataFrame:
    """Unpivot columns into (column_name, value as text); NULL stays NULL."""
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns
    ])
    return df.select(F.inline(pairs))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, exact distinct non-NULL values, longest text."""
    cols = df.columns
    string_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    # NULL counts and lengths need no shuffle: one global aggregate.
    stats = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"n_null_{i}") for i, c in enumerate(cols)],
        *[
            (F.max(F.length(c)) if c in string_cols else F.lit(None).cast("int")).alias(f"max_len_{i}")
            for i, c in enumerate(cols)
        ],
    )
    stat_rows = stats.select(F.inline(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("n_rows").alias("n_rows"),
            F.col(f"n_null_{i}").cast("bigint").alias("n_nulls"),
            F.col(f"max_len_{i}").cast("int").alias("max_length"),
        )
        for i, c in enumerate(cols)
    ])))
    # Exact distinct counts: distinct (column, value) pairs, then count.
    distinct = (
        _as_text_pairs(df, cols)
        .where(F.col("value").isNotNull())
        .distinct()
        .groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    )
    return stat_rows.join(distinct, "column_name", "left").select(
        "column_name", "n_rows", "n_nulls",
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
        "max_length",
    )


def approx_distinct(tables: Mapping[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Per table and column: HyperLogLog++ distinct estimate and exact row count.

    Values are unpivoted to (column, text) so each group carries one sketch;
    a relative standard deviation of 1% keeps estimates well within 5% of
    the exact count.  Only per-partition sketches are shuffled, never rows.
    """
    out = None
    for name, df in tables.items():
        # One row for every column, also of a table without rows.
        totals = df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.explode(F.array(*[F.lit(c) for c in df.columns])).alias("column_name"), "n_rows")
        sketches = (
            _as_text_pairs(df, df.columns)
            .groupBy("column_name")
            .agg(F.approx_count_distinct("value", rsd).cast("bigint").alias("approx_distinct"))
        )
        one = totals.join(sketches, "column_name", "left").select(
            F.lit(name).alias("table_name"), "column_name",
            F.coalesce("approx_distinct", F.lit(0)).cast("bigint").alias("approx_distinct"), "n_rows")
        out = one if out is None else out.unionByName(one)
    return out


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Distinct rows that occur at least twice, with their number of copies."""
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") >= 2)
    )


def hot_keys(df: DataFrame, column: str, min_share: float = 0.01) -> DataFrame:
    """Non-NULL values of ``column`` holding at least ``min_share`` of all rows."""
    total = df.select(F.count(F.lit(1))).scalar()
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(column, "n_rows", (F.col("n_rows") / total).cast("double").alias("share"))
        .where(F.col("share") >= min_share)
    )


def split_bounds(df: DataFrame, column: str) -> DataFrame:
    """Minimum and maximum of the split column, all rows and NULL rows."""
    return df.agg(
        F.min(column).alias(f"min_{column}"),
        F.max(column).alias(f"max_{column}"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(column).isNull()).cast("bigint").alias("n_null"),
    )


def split_skew(df: DataFrame, column: str, n_ranges: int = 16) -> DataFrame:
    """Rows per equal-width range of the split column, as a scan would cut it."""
    spark = df.sparkSession
    bounds = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
    lo = bounds.select(F.col("lo").cast("bigint")).scalar()
    hi = bounds.select(F.col("hi").cast("bigint")).scalar()
    total = df.select(F.count(F.lit(1))).scalar()
    v = F.col(column).cast("bigint")
    bucket = F.floor((v - lo) * F.lit(n_ranges) / (hi - lo + 1)).cast("int")
    counts = df.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    all_buckets = spark.range(n_ranges).select(F.col("id").cast("int").alias("bucket"))
    # Emit the ranges only when the column has values at all.
    has_values = df.where(F.col(column).isNotNull()).select(F.count(F.lit(1))).scalar() > 0
    ranges = (
        all_buckets.where(has_values)
        .join(counts.where(F.col("bucket").isNotNull()), "bucket", "left")
        .select("bucket", F.coalesce("n", F.lit(0)).alias("n_rows"))
    )
    nulls = counts.where(F.col("bucket").isNull()).select("bucket", F.col("n").alias("n_rows"))
    return ranges.unionByName(nulls).select(
        "bucket", F.col("n_rows").cast("bigint").alias("n_rows"),
        (F.col("n_rows") / total).cast("double").alias("share"),
    )


def balanced_splits(df: DataFrame, column: str, n_ranges: int = 16, accuracy: int = 10000) -> DataFrame:
    """Approximate boundaries that cut the column into ranges of equal row counts."""
    qs = [i / n_ranges for i in range(1, n_ranges)]
    return (
        df.where(F.col(column).isNotNull())
        .agg(F.percentile_approx(column, qs, accuracy).alias("b"))
        .select(F.posexplode("b").alias("i", "boundary"))
        .select((F.col("i") + 1).cast("int").alias("split_no"), "boundary")
    )


def text_risks(df: DataFrame) -> DataFrame:
    """Per string column, also one without values: values a careless CSV landing would corrupt."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    risks = {
        "n_empty": lambda v: v == "",
        "n_edge_space": lambda v: v.rlike(r"^[ \t]|[ \t]\z"),
        "n_line_break": lambda v: v.rlike(r"[\r\n]"),
        "n_quote": lambda v: v.contains('"'),
        "n_comma": lambda v: v.contains(","),
        "n_null_word": lambda v: v.isin("NULL", "null", "\\N"),
        "n_non_ascii": lambda v: v.rlike(r"[^\x00-\x7F]"),
    }
    # One global aggregate, which has its row on an empty table too.
    counts = df.agg(*[
        F.struct(F.lit(c).alias("column_name"), *[
            F.count_if(risk(F.col(c))).cast("bigint").alias(name) for name, risk in risks.items()
        ]).alias(f"c{i}")
        for i, c in enumerate(cols)
    ])
    return counts.select(F.inline(F.array(*[F.col(f"c{i}") for i in range(len(cols))])))


def value_text(col: Column, data_type: T.DataType) -> Column:
    """A value as report text: decimal integers, ISO dates, trimmed fractions."""
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        frac = F.regexp_replace(F.date_format(col, "SSSSSS"), "0+$", "")
        return F.concat(
            F.date_format(col, "yyyy-MM-dd HH:mm:ss"),
            F.when(frac != "", F.concat(F.lit("."), frac)).otherwise(F.lit("")),
        )
    if isinstance(data_type, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    return col.cast("string")


def column_stats(df: DataFrame) -> DataFrame:
    """Per column: non-NULL values, NULLs, minimum and maximum as text."""
    fields = df.schema.fields
    agg = df.agg(
        *[F.count(F.col(f.name)).alias(f"v{i}") for i, f in enumerate(fields)],
        F.count(F.lit(1)).alias("n"),
        *[F.min(F.col(f.name)).alias(f"lo{i}") for i, f in enumerate(fields)],
        *[F.max(F.col(f.name)).alias(f"hi{i}") for i, f in enumerate(fields)],
    )
    return agg.select(F.inline(F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"v{i}").alias("n_values"),
            (F.col("n") - F.col(f"v{i}")).alias("n_nulls"),
            value_text(F.col(f"lo{i}"), f.dataType).alias("min_value"),
            value_text(F.col(f"hi{i}"), f.dataType).alias("max_value"),
        )
        for i, f in enumerate(fields)
    ])))


def landing_key(schema_name: Column, table_name: Column) -> Column:
    """The directory key a table lands under: trimmed, lower-cased names."""
    return F.concat_ws("/", F.lower(F.trim(schema_name)), F.lower(F.trim(table_name)))


def landing_path_collisions(catalog: DataFrame) -> DataFrame:
    """Base tables whose landing directories would collide."""
    base = catalog.where(F.col("table_type") == "BASE TABLE").select(
        "object_id", "schema_name", "table_name",
        landing_key(F.col("schema_name"), F.col("table_name")).alias("landing_key"),
    )
    groups = base.groupBy("landing_key").agg(F.count(F.lit(1)).alias("n_objects")).where(
        F.col("n_objects") >= 2
    )
    return base.join(groups, "landing_key").select(
        "object_id", "schema_name", "table_name", "landing_key", "n_objects"
    )


def csv_records(spark, path: str) -> DataFrame:
    """The records of landed CSV files: `uri`, `record` (its number in the file, the header's is 0), `value` and `joined`.

    Quoted text may hold line breaks, so Spark's CSV reader gives each file to
    one task.  Here files are read in blocks of lines.  A line break ends a
    record if the quotes before it are even in number, and a file's blocks need
    only their counts from each other.  `joined` tells records of several lines.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("uri"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), "value", (quotes % 2).alias("odd"))
    so_far = Window.partitionBy("uri", "block").orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    lines = lines.withColumn("open", F.sum("odd").over(so_far) % 2)
    earlier = Window.partitionBy("uri").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        lines.groupBy("uri", "block").agg(
            (F.sum("odd") % 2).alias("flips"), F.count_if(F.col("open") == 0).alias("n_even"), F.count_if(F.col("open") == 1).alias("n_odd"))
        .withColumn("begins", F.coalesce(F.sum("flips").over(earlier), F.lit(0)) % 2)
        .withColumn("n_ends", F.when(F.col("begins") == 0, F.col("n_even")).otherwise(F.col("n_odd")))
        .select("uri", "block", "begins", F.coalesce(F.sum("n_ends").over(earlier), F.lit(0)).alias("before"))
    )
    lines = lines.join(F.broadcast(blocks), ["uri", "block"])
    ends = ((F.col("open") + F.col("begins")) % 2 == 0).cast("long")
    inside = (F.col("open") + F.col("odd") + F.col("begins")) % 2 == 1
    lines = lines.withColumns({"whole": (ends == 1) & ~inside, "record": F.col("before") + F.sum(ends).over(so_far) - ends})
    parts = F.sort_array(F.collect_list(F.struct("block", "line", "value")))
    joined = lines.where(~F.col("whole")).groupBy("uri", "record").agg(F.array_join(parts["value"], "\n").alias("value"))
    return lines.where("whole").select("uri", "record", "value", F.lit(False).alias("joined")).unionAll(
        joined.select("uri", "record", "value", F.lit(True)))


def validate_csv_files(spark, path: str, schema: T.StructType) -> DataFrame:
    """Parse every value of every landed CSV part file with its stored schema.

    One row per file: `path`, `malformed` (a value that does not parse, a wrong
    number of fields, a quote left open or another header) and `n_rows`, NULL
    when malformed.  ``path`` may be a pattern for several directories.  Large
    files are read by many tasks.
    """
    from lakeport.operators.sinks import LOAD_DIALECT, csv_file_schema

    corrupt = "_corrupt_record"
    opts = {k: v for k, v in LOAD_DIALECT.reader_options().items() if k not in ("header", "enforceSchema")}
    opts.update(mode="PERMISSIVE", columnNameOfCorruptRecord=corrupt)
    names = ["`{}`".format(n.replace("`", "``")) for n in schema.names]
    typed = ", ".join(f"{n} {f.dataType.simpleString()}" for n, f in zip(names, csv_file_schema(schema), strict=True))
    header = F.from_csv("value", ", ".join(f"{n} string" for n in names), opts)
    titles = F.array(*[F.lower(header[n]) for n in schema.names])
    # Lines may only be joined inside a quoted value; elsewhere a quote is part of no landed text.
    value = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\n]*+)'
    torn = F.col("joined") & ~F.col("value").rlike(rf"\A{value}(?:,{value})*+\z")
    rows = csv_records(spark, path).where((F.col("value") != "") | F.col("joined")).withColumn(
        "parsed", F.from_csv("value", f"{typed}, {corrupt} string", opts))
    wrong = F.when(F.col("record") == 0, ~titles.eqNullSafe(F.array(*[F.lit(n.lower()) for n in schema.names]))).otherwise(
        F.col("parsed")[corrupt].isNotNull())
    # The hash of every column feeds the result, so no column is pruned from parsing.
    per_file = rows.select("uri", "record", (torn | wrong).alias("bad"), F.xxhash64("parsed").alias("h")).groupBy("uri").agg(
        F.count_if((F.col("record") > 0) & F.col("h").isNotNull()).alias("n"), F.bool_or("bad").alias("bad"))
    listing = (
        spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
        .select(F.col("_metadata.file_path").alias("uri"))
    )
    malformed = F.coalesce("bad", F.lit(False))
    return listing.join(per_file, "uri", "left").select(
        F.col("uri").alias("path"), malformed.alias("malformed"),
        F.when(~malformed, F.coalesce("n", F.lit(0))).cast("bigint").alias("n_rows"))


def landing_summary(spark, root: str, schema_name: str, table_name: str, run_id: str,
                    path: str) -> DataFrame:
    """One row about a landed load: rows read back, columns, header line, files, state."""
    from lakeport.operators.ledger import table_last_state
    from lakeport.plans.ledger_store import Ledger
    from lakeport.sources.landed import read_published

    df = read_published(spark, root, schema_name, table_name)
    parts = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path")
    header = spark.read.option("pathGlobFilter", "part-*").text(path).limit(1).collect()
    state = table_last_state(Ledger(spark, root).read()).where(
        (F.col("run_id") == run_id) & (F.col("table_name") == table_name)
    ).select("state").collect()
    return spark.createDataFrame(
        [(int(df.count()), len(df.columns), header[0][0] if header else None, int(parts.count()),
          state[0][0] if state else None)],
        "n_rows bigint, n_columns int, header string, n_files bigint, state string",
    )
