"""Sources of tables to load: a JDBC database or a set of Parquet tables.

A source lists its tables (a catalog DataFrame) and scans one table at a time.
JDBC scans run in parallel ranges of a split column; a Parquet source is read
in parallel file splits, so a split column does not change its plan.  In both
cases the rows read never depend on the split.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

def _sql_literal(v) -> str:
    return str(v) if isinstance(v, (int, float, Decimal)) else "'" + str(v).replace("'", "''") + "'"


@dataclass(frozen=True)
class Split:
    """Parallel ranges of a numeric, date or timestamp column.

    By default the ranges have equal width between ``lower`` and ``upper``
    (taken from the column's MIN and MAX when not given).  ``boundaries``
    (ascending values, such as approximate quantiles computed over the
    previous landing of the table) cut ranges of about equal row counts
    instead, so a skewed column does not leave most rows in one task.

    A single value can hold a large share of the rows (a placeholder id), and
    no range of the split column can cut it.  ``hot_values`` lists such
    values (for example from ``hot_keys`` over the previous landing); each is
    read in ``hot_parts`` ranges of the numeric ``hot_column`` instead.
    """

    column: str
    num_partitions: int = 8
    lower: object | None = None
    upper: object | None = None
    boundaries: tuple | None = None
    hot_values: tuple = ()
    hot_column: str | None = None
    hot_parts: int = 8

    def predicates(self, quote_column) -> list[str]:
        """WHERE clauses, one per range, that together cover every row once."""
        col = quote_column(self.column)
        cuts = sorted(set(self.boundaries or ()))
        if not cuts:
            preds = ["1=1"]
        else:
            preds = [f"({col} < {_sql_literal(cuts[0])} OR {col} IS NULL)"]
            for lo, hi in zip(cuts, cuts[1:]):
                preds.append(f"({col} >= {_sql_literal(lo)} AND {col} < {_sql_literal(hi)})")
            preds.append(f"{col} >= {_sql_literal(cuts[-1])}")
        if self.hot_values:
            hot = ", ".join(_sql_literal(v) for v in self.hot_values)
            preds = [f"{p} AND ({col} IS NULL OR {col} NOT IN ({hot}))" for p in preds]
        return preds

    def hot_predicates(self, quote_column, bounds: dict) -> list[str]:
        """Ranges of ``hot_column`` within each hot value; ``bounds`` maps value to (min, max)."""
        col, salt = quote_column(self.column), quote_column(self.hot_column)
        preds = []
        for v in self.hot_values:
            eq = f"{col} = {_sql_literal(v)}"
            lo, hi = bounds.get(v, (None, None))
            if lo is None or hi is None or hi == lo:
                preds.append(eq)
                continue
            step = (hi - lo) / self.hot_parts
            cuts = sorted({lo + step * i for i in range(1, self.hot_parts)})
            if isinstance(lo, int):
                cuts = sorted({int(c) for c in cuts} - {lo})
            edges = [None, *cuts, None]
            for a, b in zip(edges, edges[1:]):
                part = [eq]
                if a is not None:
                    part.append(f"{salt} >= {_sql_literal(a)}")
                if b is not None:
                    part.append(f"{salt} < {_sql_literal(b)}")
                clause = " AND ".join(part)
                if a is None:
                    clause = f"{eq} AND ({salt} IS NULL OR {salt} < {_sql_literal(b)})" if b is not None else eq
                preds.append(clause)
        return preds


class Source:
    """A relational source: list tables, scan one table."""

    spark: SparkSession

    def catalog(self) -> DataFrame:
        raise NotImplementedError

    def scan(self, schema_name: str, table_name: str, split: Split | None = None) -> DataFrame:
        raise NotImplementedError


class TableSource(Source):
    """Tables served from Parquet paths or ready DataFrames, keyed by (schema, table).

    ``catalog`` lists every key.  A key whose path cannot be read fails when
    it is scanned, as an unreadable source table does.  Scans run in parallel
    file splits (``spark.sql.files.maxPartitionBytes``); a ``Split`` given for
    a database source is accepted and has nothing to add here, since cutting
    a file scan by value ranges would only read the files more than once.
    """

    def __init__(self, spark: SparkSession, tables: Mapping[tuple[str, str], str | DataFrame],
                 catalog: DataFrame | None = None, exact: bool = False):
        self.spark = spark
        self.tables = dict(tables)
        self._catalog = catalog
        # exact: names must match as spelled; otherwise letter case is ignored.
        self.exact = exact

    def catalog(self) -> DataFrame:
        if self._catalog is not None:
            return self._catalog
        rows = [(s, t) for s, t in self.tables]
        df = self.spark.createDataFrame(rows, "schema_name string, table_name string")
        return df.select(
            F.xxhash64("schema_name", "table_name").alias("object_id"),
            "schema_name", "table_name", F.lit("BASE TABLE").alias("table_type"),
        )

    def _lookup(self, schema_name: str, table_name: str):
        if (schema_name, table_name) in self.tables:
            return self.tables[(schema_name, table_name)]
        if self.exact:
            raise KeyError(f"source has no table {schema_name}.{table_name}")
        for (s, t), v in self.tables.items():
            if s.lower() == schema_name.lower() and t.lower() == table_name.lower():
                return v
        raise KeyError(f"source has no table {schema_name}.{table_name}")

    def scan(self, schema_name: str, table_name: str, split: Split | None = None) -> DataFrame:
        v = self._lookup(schema_name, table_name)
        if isinstance(v, DataFrame):
            return v
        return self.spark.read.parquet(v)


@dataclass
class JdbcSource(Source):
    """A database read over JDBC, one partition per range of the split column."""

    spark: SparkSession
    url: str
    driver: str | None = None
    properties: dict[str, str] = field(default_factory=dict)
    fetchsize: int = 10_000

    def _reader(self):
        r = self.spark.read.format("jdbc").option("url", self.url).options(**self.properties)
        if self.driver:
            r = r.option("driver", self.driver)
        # MIN/MAX/COUNT run inside the database when Spark asks for them.
        return (
            r.option("fetchsize", str(self.fetchsize)).option("preferTimestampNTZ", "true")
            .option("pushDownAggregate", "true")
        )

    def query(self, sql: str) -> DataFrame:
        return self._reader().option("query", sql).load()

    def catalog(self) -> DataFrame:
        if self.url.startswith("jdbc:derby:"):
            sql = (
                "SELECT s.SCHEMANAME AS schema_name, t.TABLENAME AS table_name, "
                "CASE t.TABLETYPE WHEN 'T' THEN 'BASE TABLE' WHEN 'V' THEN 'VIEW' END AS table_type "
                "FROM SYS.SYSTABLES t JOIN SYS.SYSSCHEMAS s ON t.SCHEMAID = s.SCHEMAID "
                "WHERE t.TABLETYPE IN ('T', 'V')"
            )
        else:
            sql = (
                "SELECT TABLE_SCHEMA AS schema_name, TABLE_NAME AS table_name, "
                "TABLE_TYPE AS table_type FROM INFORMATION_SCHEMA.TABLES"
            )
        df = self.query(sql)
        lower = {c: c.lower() for c in df.columns}
        df = df.select(*[F.col(c).alias(lower[c]) for c in df.columns])
        return df.select(
            F.xxhash64("schema_name", "table_name").alias("object_id"),
            "schema_name", "table_name", "table_type",
        )

    def ident(self, name: str) -> str:
        """A quoted identifier: backticks for MySQL and MariaDB, ANSI double quotes otherwise."""
        if self.url.startswith(("jdbc:mysql:", "jdbc:mariadb:")):
            return "`{}`".format(name.replace("`", "``"))
        return '"{}"'.format(name.replace('"', '""'))

    def quote(self, schema_name: str, table_name: str) -> str:
        return f"{self.ident(schema_name)}.{self.ident(table_name)}"

    def bounds(self, schema_name: str, table_name: str, column: str):
        """MIN and MAX of the split column, computed inside the database."""
        col = self.ident(column)
        row = self.query(
            f"SELECT MIN({col}) AS lo, MAX({col}) AS hi FROM {self.quote(schema_name, table_name)}"
        ).first()
        return row[0], row[1]

    def scan(self, schema_name: str, table_name: str, split: Split | None = None) -> DataFrame:
        r = self._reader().option("dbtable", self.quote(schema_name, table_name))
        if split is None:
            return r.load()
        if split.boundaries or split.hot_values:
            return self._scan_predicates(schema_name, table_name, split)
        lo, hi = split.lower, split.upper
        if lo is None or hi is None:
            lo, hi = self.bounds(schema_name, table_name, split.column)
        if lo is None:
            # No non-NULL split value: one range reads everything.
            return r.load()
        # Bounds set the stride only; rows outside them and NULLs are still
        # read by the first and last ranges.
        return (
            r.option("partitionColumn", split.column)
            .option("lowerBound", str(lo))
            .option("upperBound", str(hi))
            .option("numPartitions", str(split.num_partitions if hi != lo else 1))
            .load()
        )


    def _scan_predicates(self, schema_name: str, table_name: str, split: Split) -> DataFrame:
        """One partition per WHERE clause: quantile ranges, then ranges inside hot values."""
        q = self.ident
        preds = split.predicates(q)
        if split.hot_values:
            if split.hot_column is None:
                raise ValueError("hot_values need a hot_column to cut them")
            hot = ", ".join(_sql_literal(v) for v in split.hot_values)
            rows = self.query(
                f"SELECT {q(split.column)} AS v, MIN({q(split.hot_column)}) AS lo, MAX({q(split.hot_column)}) AS hi "
                f"FROM {self.quote(schema_name, table_name)} WHERE {q(split.column)} IN ({hot}) "
                f"GROUP BY {q(split.column)}"
            ).collect()
            preds += split.hot_predicates(q, {r[0]: (r[1], r[2]) for r in rows})
        props = {"fetchsize": str(self.fetchsize), "preferTimestampNTZ": "true", **self.properties}
        if self.driver:
            props["driver"] = self.driver
        return self.spark.read.jdbc(self.url, self.quote(schema_name, table_name),
                                    predicates=preds, properties=props)


def derby_memory_url(name: str) -> str:
    """URL of an in-process Derby database held in JVM memory (no server, no port)."""
    return f"jdbc:derby:memory:{name};create=true"


DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"
