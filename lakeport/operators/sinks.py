"""Landing sinks: CSV in the load dialect, Parquet with statistics, and JDBC tables.

Spark's default CSV options do not round-trip text: they trim spaces, read
``""`` as NULL, break rows at embedded newlines and cut timestamp fractions.
:class:`CsvDialect` fixes every option on both the writer and the reader, and
readers always get the stored schema, never an inferred one.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeport.functions.conform import RAW_SRC_COLUMNS, conform
from lakeport.sources.tables import JdbcSource

# Written for NULL in one-column tables (whose NULL row would otherwise be an
# empty line that readers skip) and recognised as NULL on reading.  It uses a
# private-use character, so it never occurs in real text.
NULL_SENTINEL = "NULL"


@dataclass(frozen=True)
class CsvDialect:
    """The landing CSV format: comma, newline, header row, no compression."""

    sep: str = ","
    line_sep: str = "\n"
    header: bool = True
    compression: str = "none"
    quote: str = '"'
    escape: str = '"'
    date_format: str = "yyyy-MM-dd"
    timestamp_ntz_format: str = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"
    # multiLine files cannot be split on reading, so bound their size.
    max_records_per_file: int = 500_000

    def _common(self) -> dict[str, str]:
        return {
            "sep": self.sep,
            "lineSep": self.line_sep,
            "header": str(self.header).lower(),
            "quote": self.quote,
            "escape": self.escape,
            "dateFormat": self.date_format,
            "timestampNTZFormat": self.timestamp_ntz_format,
            "timestampFormat": self.timestamp_format,
        }

    def writer_options(self, n_columns: int) -> dict[str, str]:
        opts = self._common()
        opts.update(
            compression=self.compression,
            ignoreLeadingWhiteSpace="false",
            ignoreTrailingWhiteSpace="false",
            emptyValue='""',
            maxRecordsPerFile=str(self.max_records_per_file),
        )
        if n_columns == 1:
            opts["nullValue"] = NULL_SENTINEL
        return opts

    def reader_options(self) -> dict[str, str]:
        opts = self._common()
        opts.update(
            multiLine="true",
            mode="FAILFAST",
            enforceSchema="false",
            nullValue=NULL_SENTINEL,
            emptyValue="",
            ignoreLeadingWhiteSpace="false",
            ignoreTrailingWhiteSpace="false",
        )
        return opts


LOAD_DIALECT = CsvDialect()


def _nested(dt: T.DataType) -> bool:
    return isinstance(dt, (T.ArrayType, T.MapType, T.StructType, T.VariantType))


def _as_text(dt: T.DataType) -> bool:
    return _nested(dt) or isinstance(dt, T.BinaryType)


def to_csv_columns(df: DataFrame) -> DataFrame:
    """Nested columns become JSON text and binary columns base64 text, since CSV
    holds only atomic text values."""
    def out(f: T.StructField):
        if _nested(f.dataType):
            return F.to_json(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.BinaryType):
            return F.base64(F.col(f.name)).alias(f.name)
        return F.col(f.name)
    return df.select(*[out(f) for f in df.schema.fields])


def csv_file_schema(schema: T.StructType) -> T.StructType:
    """The schema of the CSV files themselves: nested and binary columns as strings."""
    return T.StructType([
        T.StructField(f.name, T.StringType(), True, f.metadata) if _as_text(f.dataType) else f
        for f in schema.fields
    ])


def from_csv_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Parse JSON and base64 text back into the stored types."""
    def back(f: T.StructField):
        if _nested(f.dataType):
            return F.from_json(F.col(f.name), f.dataType).alias(f.name)
        if isinstance(f.dataType, T.BinaryType):
            return F.unbase64(F.col(f.name)).alias(f.name)
        return F.col(f.name)
    return df.select(*[back(f) for f in schema.fields])


def write_csv(df: DataFrame, path: str, dialect: CsvDialect = LOAD_DIALECT, mode: str = "errorifexists") -> None:
    """Land ``df`` as CSV part files, each with a header row."""
    out = to_csv_columns(df)
    out.write.mode(mode).options(**dialect.writer_options(len(out.columns))).csv(path)


def read_csv(spark: SparkSession, path: str | list[str], schema: T.StructType,
             dialect: CsvDialect = LOAD_DIALECT) -> DataFrame:
    """Read landed CSV (one directory or several) with its stored schema, never inferred."""
    paths = [path] if isinstance(path, str) else list(path)
    raw = (
        spark.read.schema(csv_file_schema(schema))
        .options(**dialect.reader_options())
        .csv(paths)
    )
    return from_csv_columns(raw, schema)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Land ``df`` as Parquet; footers carry per-column min/max statistics."""
    (
        df.write.mode(mode)
        .option("compression", "snappy")
        .option("parquet.enable.dictionary", "true")
        .parquet(path)
    )


def read_parquet(spark: SparkSession, path: str | list[str], schema: T.StructType | None = None) -> DataFrame:
    paths = [path] if isinstance(path, str) else list(path)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*paths)


def write_landing(df: DataFrame, path: str, fmt: str, dialect: CsvDialect = LOAD_DIALECT) -> None:
    if fmt == "csv":
        write_csv(df, path, dialect)
    elif fmt == "parquet":
        write_parquet(df, path)
    else:
        raise ValueError(f"unknown landing format {fmt!r}")


def read_landing(spark: SparkSession, path: str | list[str], fmt: str, schema: T.StructType,
                 dialect: CsvDialect = LOAD_DIALECT) -> DataFrame:
    if fmt == "csv":
        return read_csv(spark, path, schema, dialect)
    if fmt == "parquet":
        return read_parquet(spark, path, schema)
    raise ValueError(f"unknown landing format {fmt!r}")


def write_with_schema(df: DataFrame, path: str, fmt: str, dialect: CsvDialect = LOAD_DIALECT) -> None:
    """Land ``df`` and store its schema beside the files, in a hidden ``_schema`` folder."""
    write_landing(df, path, fmt, dialect)
    df.sparkSession.createDataFrame([(df.schema.json(),)], "schema string").coalesce(1).write.text(
        f"{path}/_schema"
    )


def stored_schema(spark: SparkSession, path: str) -> T.StructType:
    """The schema stored beside a landed directory."""
    import json

    return T.StructType.fromJson(json.loads(spark.read.text(f"{path}/_schema").first()[0]))


def read_with_schema(spark: SparkSession, path: str, fmt: str, dialect: CsvDialect = LOAD_DIALECT) -> DataFrame:
    """Read a landed directory with the schema stored beside it."""
    return read_landing(spark, path, fmt, stored_schema(spark, path), dialect)


@dataclass(frozen=True)
class JdbcTarget:
    """A relational database reached over JDBC."""

    url: str
    driver: str | None = None
    properties: dict[str, str] = field(default_factory=dict)
    batchsize: int = 10_000

    def options(self) -> dict[str, str]:
        opts = {"url": self.url, **self.properties}
        if self.driver:
            opts["driver"] = self.driver
        return opts


def execute(spark: SparkSession, target: JdbcTarget, *statements: str) -> list[int]:
    """Run SQL statements in one transaction; returns the rows each of them changed."""
    jvm = spark.sparkContext._jvm
    properties = jvm.java.util.Properties()
    for name, value in target.properties.items():
        properties.setProperty(name, value)
    if target.driver:
        loader = jvm.java.lang.Thread.currentThread().getContextClassLoader()
        driver = loader.loadClass(target.driver).newInstance()
    else:
        driver = jvm.java.sql.DriverManager.getDriver(target.url)
    connection = driver.connect(target.url, properties)
    try:
        connection.setAutoCommit(False)
        changed = [connection.createStatement().executeUpdate(sql) for sql in statements]
        connection.commit()
        return changed
    except Exception:
        connection.rollback()
        raise
    finally:
        connection.close()


def _empty_copy_sql(url: str, table: str, copy: str) -> str:
    """SQL that creates ``copy`` with the columns of ``table`` and no rows."""
    if url.startswith("jdbc:sqlserver:"):
        return f"SELECT * INTO {copy} FROM {table} WHERE 1 = 0"
    if url.startswith(("jdbc:derby:", "jdbc:postgresql:")):
        return f"CREATE TABLE {copy} AS SELECT * FROM {table} WITH NO DATA"
    return f"CREATE TABLE {copy} AS SELECT * FROM {table} WHERE 1 = 0"


def _append_whole(df: DataFrame, target: JdbcTarget, table: str, column_types: str | None) -> None:
    """Insert all of ``df`` or nothing: fill a staging table in parallel, then copy it inside the database."""
    spark = df.sparkSession
    create = df.limit(0).write.format("jdbc").options(**target.options()).option("dbtable", table)
    if column_types:
        create = create.option("createTableColumnTypes", column_types)
    create.mode("ignore").save()
    end = table[-1] if table[-1] in '"`]' else ""
    staging = f"{table.removesuffix(end)}_{uuid.uuid4().hex[:12]}{end}"
    execute(spark, target, _empty_copy_sql(target.url, table, staging))
    try:
        append_table(df, target, staging)
        # A task that is run again after it has committed leaves its rows twice.
        expected, staged = df.count(), read_table(spark, target, staging).count()
        if staged != expected:
            raise RuntimeError(f"{staged} rows were staged for {table} instead of {expected}; nothing was inserted")
        names = ", ".join(JdbcSource(spark, target.url).ident(c) for c in df.columns)
        execute(spark, target, f"INSERT INTO {table} ({names}) SELECT {names} FROM {staging}")
    finally:
        execute(spark, target, f"DROP TABLE {staging}")


def append_table(df: DataFrame, target: JdbcTarget, table: str, atomic: bool = False,
                 column_types: str | None = None) -> None:
    """Insert ``df`` into a relational table and commit.

    Spark commits each partition in its own transaction.  With ``atomic=True``
    the partitions fill a staging table beside the target, and one statement
    inside the database then inserts all rows or none.
    """
    if atomic:
        _append_whole(df, target, table, column_types)
        return
    w = df.write.format("jdbc").options(**target.options()).option("dbtable", table).option(
        "batchsize", str(target.batchsize)
    )
    if column_types:
        w = w.option("createTableColumnTypes", column_types)
    w.mode("append").save()


def read_table(spark: SparkSession, target: JdbcTarget, table: str) -> DataFrame:
    return (
        spark.read.format("jdbc").options(**target.options()).option("dbtable", table)
        .option("preferTimestampNTZ", "true").load()
    )


def seed_if_empty(df: DataFrame, target: JdbcTarget, table: str) -> int:
    """Create the table when absent and insert ``df`` only when it has no rows.

    The guard is "has no rows", not "is absent": an existing empty table is
    seeded and one existing row blocks the whole seed.  Returns rows inserted.
    """
    spark = df.sparkSession
    # mode("ignore") creates the table when absent and does nothing otherwise.
    df.limit(0).write.format("jdbc").options(**target.options()).option("dbtable", table).mode("ignore").save()
    if not read_table(spark, target, table).isEmpty():
        return 0
    append_table(df, target, table, atomic=True)
    return int(read_table(spark, target, table).count())


def stamp(df: DataFrame, column: str, at) -> DataFrame:
    """Add one load timestamp, the same for every row, cut to the whole second.

    ``at`` is fixed by the caller before the job starts, so retried or split
    tasks all write the same value.
    """
    value = F.date_trunc("second", F.lit(at).cast("timestamp_ntz")).cast("timestamp_ntz")
    return df.withColumn(column, value)


def append_batches(df: DataFrame, target: JdbcTarget, table: str, batch: str, columns: list[str]) -> dict:
    """Insert the ``columns`` of each batch in a transaction of its own; returns the error of each batch that failed.

    All rows first fill a staging table in parallel.  The database then copies
    one batch after the other, so a batch that breaks a constraint leaves its
    neighbours committed.
    """
    spark, quote = df.sparkSession, JdbcSource(df.sparkSession, target.url).ident
    df.limit(0).select(*columns).write.format("jdbc").options(**target.options()).option("dbtable", table).mode("ignore").save()
    end = table[-1] if table[-1] in '"`]' else ""
    staging = f"{table.removesuffix(end)}_{uuid.uuid4().hex[:12]}{end}"
    # Databases may not compare long texts, so batches go by a number.
    number = F.xxhash64(df[f"`{batch}`"])
    staged = df.select(number.alias("staged_batch"), *columns)
    append_table(staged, target, staging)
    failed = {}
    try:
        expected, found = df.count(), read_table(spark, target, staging).count()
        if found != expected:  # a task that ran again after its commit
            raise RuntimeError(f"{found} rows were staged for {table} instead of {expected}; nothing was inserted")
        execute(spark, target, f"CREATE INDEX {quote('i_' + uuid.uuid4().hex[:12])} ON {staging} ({quote('staged_batch')})")
        names = ", ".join(map(quote, columns))
        for name, staged_batch in df.select(batch, number).distinct().toLocalIterator():
            try:
                execute(spark, target, f"INSERT INTO {table} ({names}) SELECT {names} FROM {staging} WHERE {quote('staged_batch')} = {staged_batch}")
            except Py4JJavaError as exc:  # what the database said
                failed[name] = exc.java_exception.getMessage()
    finally:
        execute(spark, target, f"DROP TABLE {staging}")
    return failed


def load_text_batches(conformed: DataFrame, target: JdbcTarget, table: str, quarantine: str,
                      typed_columns: list[str], batch: str = "batch_id", line: str = "line_no") -> None:
    """Insert conformed text batches, each batch all or nothing and on its own.

    A batch with any rejected row is quarantined with the reason of its first
    bad line, and a batch that the database refuses with the database's error.
    None of their rows is inserted.
    """
    bad = F.col("reject_reason").isNotNull()
    per_batch = conformed.groupBy(batch).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(bad).alias("n_rejected"),
        F.min_by("reject_reason", F.when(bad, F.struct(F.col(line)))).alias("reject_reason"),
    )
    rejected = per_batch.where(F.col("n_rejected") > 0)
    rejected.write.mode("errorifexists").parquet(quarantine)
    good = conformed.join(rejected.select(batch), batch, "left_anti")
    failed = append_batches(good, target, table, batch, typed_columns)
    if failed:
        errors = conformed.sparkSession.createDataFrame(list(failed.items()), T.StructType([conformed.schema[batch], T.StructField("error", T.StringType())]))
        refused = per_batch.join(errors, batch).select(batch, "n_rows", "n_rejected", F.col("error").alias("reject_reason"))
        refused.write.mode("append").parquet(quarantine)


def load_repaired_batches(rows: DataFrame, fields: list[str], target: JdbcTarget, table: str, quarantine: str,
                          batch: str = "batch_id", line: str = "line_no") -> dict:
    """Insert text batches in two attempts, blanking on the second what does not conform.

    Attempt 1 inserts each batch whose rows all conform.  All rows of the
    others go to ``quarantine`` with their original text and their
    ``reject_reason``.  Attempt 2 reads them from there, sets every field that
    breaks its rule to NULL and inserts these batches.  The table gets the
    batch, the line, the typed columns, ``attempt`` and ``n_blanked`` (fields
    of the row set to NULL).  Returns the batches that the database refused.
    """
    typed = [d.name for d in RAW_SRC_COLUMNS]
    judged = conform(rows, fields, keep=(batch, line, *fields))
    bad = judged.where(F.col("reject_reason").isNotNull()).select(F.col(batch).alias("bad_batch")).distinct()
    same = F.col(batch).eqNullSafe(F.col("bad_batch"))
    judged.join(bad, same, "left_semi").select(batch, line, *fields, "reject_reason").write.parquet(quarantine)
    held = rows.sparkSession.read.parquet(quarantine)
    columns = [batch, line, *typed, "attempt", "n_blanked"]
    failed = {}
    for attempt, some in ((1, judged.join(bad, same, "left_anti")), (2, conform(held, fields, keep=(batch, line, *fields)))):
        blanked = sum(((F.col(f).isNotNull() & F.col(t).isNull()).cast("int") for f, t in zip(fields, typed, strict=True)), F.lit(0))
        failed |= append_batches(some.withColumns({"attempt": F.lit(attempt), "n_blanked": blanked}), target, table, batch, columns)
    return failed
