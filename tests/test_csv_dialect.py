"""The CSV load dialect round-trips awkward text, NULLs, empty tables and duplicates."""

from __future__ import annotations

import datetime as dt
import glob
import os
import uuid
from collections import Counter

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from lakeport.operators import sinks
from lakeport.session import fresh_dir

# Made-up values for the test: each one breaks Spark's default CSV options.
EDGE_VALUES = [None, "", " pad ", "a,b", 'say "hi"', "l1\nl2", "b\\s", "c\r\nd", "\\N", "NULL", "Zoë", "e\rf"]

EDGE_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("v", T.StringType()),
    T.StructField("k", T.IntegerType()),
    T.StructField("d", T.DateType()),
])


def _edge_rows():
    rows = []
    for i, v in enumerate(EDGE_VALUES):
        k = None if i == 0 else i * 10
        d = None if i == 0 else dt.date(2023, 1, 1) + dt.timedelta(days=i)
        rows.append((i, v, k, d))
    return rows


def _round_trip(spark, df, fmt="csv"):
    path = fresh_dir(spark, f"dialect-{uuid.uuid4().hex[:6]}")
    sinks.write_with_schema(df, path, fmt)
    return path, sinks.read_with_schema(spark, path, fmt)


def test_edge_values_round_trip(spark):
    df = spark.createDataFrame(_edge_rows(), EDGE_SCHEMA).repartition(3)
    _, back = _round_trip(spark, df)
    assert back.schema == df.schema
    assert Counter(back.collect()) == Counter(df.collect())


def test_other_engine_reads_the_same_values(spark):
    df = spark.createDataFrame(_edge_rows(), EDGE_SCHEMA).coalesce(1)
    path, _ = _round_trip(spark, df)
    local = path.replace("file:", "")
    files = glob.glob(os.path.join(local, "part-*"))
    got = duckdb.sql(
        f"SELECT id, v FROM read_csv({files!r}, header=true, quote='\"', escape='\"', "
        f"columns={{'id': 'INTEGER', 'v': 'VARCHAR', 'k': 'INTEGER', 'd': 'DATE'}}, "
        f"new_line='\\n', strict_mode=false)"
    ).fetchall()
    by_id = dict(got)
    for i, v in enumerate(EDGE_VALUES):
        if v not in (None, ""):
            assert by_id[i] == v


def test_empty_table_lands_header_only(spark):
    df = spark.createDataFrame([], EDGE_SCHEMA)
    path, back = _round_trip(spark, df)
    assert back.count() == 0
    assert back.schema == df.schema
    lines = spark.read.option("pathGlobFilter", "part-*").text(path).collect()
    assert [r[0] for r in lines] == ["id,v,k,d"]


def test_one_column_table_keeps_null_rows(spark):
    df = spark.createDataFrame([(None,), ("x",), (None,), ("",)], "v string")
    _, back = _round_trip(spark, df)
    assert Counter(back.collect()) == Counter(df.collect())


def test_duplicates_and_microseconds_survive(spark):
    ts = dt.datetime(2024, 1, 2, 3, 4, 5, 123456)
    rows = [(1, ts), (1, ts), (2, None), (2, None)]
    df = spark.createDataFrame(rows, "id int, ts timestamp_ntz")
    _, back = _round_trip(spark, df)
    assert Counter(back.collect()) == Counter(df.collect())


def test_nested_column_round_trips_as_json(spark):
    rows = [(1, [1.5, -2.25]), (2, []), (3, None)]
    df = spark.createDataFrame(rows, "id bigint, e array<float>")
    _, back = _round_trip(spark, df)
    assert back.schema == df.schema
    assert Counter((r.id, tuple(r.e) if r.e is not None else None) for r in back.collect()) == Counter(
        (i, tuple(e) if e is not None else None) for i, e in rows)


def test_golden_seed_rows(spark):
    """Five seed rows stamped with a fixed time land as the expected CSV lines."""
    rows = [
        (101, "Robert", 34, "Male", "Houston", dt.date(2023, 4, 5)),
        (102, "Sam", 29, "Male", "Dallas", dt.date(2023, 3, 21)),
        (103, "Smith", 25, "Male", "Texas", dt.date(2023, 4, 10)),
        (104, "Dan", 31, "Male", "Florida", dt.date(2023, 2, 7)),
        (105, "Lily", 27, "Female", "Cannes", dt.date(2023, 1, 30)),
    ]
    df = spark.createDataFrame(rows, "EMPID int, NAME string, AGE int, GENDER string, LOCATION string, DATE date")
    df = sinks.stamp(df, "SRC_DTS", "2023-06-16 00:00:00").coalesce(1)
    path, _ = _round_trip(spark, df)
    lines = [r[0] for r in spark.read.option("pathGlobFilter", "part-*").text(path).collect()]
    assert lines[0] == "EMPID,NAME,AGE,GENDER,LOCATION,DATE,SRC_DTS"
    assert sorted(lines[1:]) == [
        "101,Robert,34,Male,Houston,2023-04-05,2023-06-16 00:00:00.000000",
        "102,Sam,29,Male,Dallas,2023-03-21,2023-06-16 00:00:00.000000",
        "103,Smith,25,Male,Texas,2023-04-10,2023-06-16 00:00:00.000000",
        "104,Dan,31,Male,Florida,2023-02-07,2023-06-16 00:00:00.000000",
        "105,Lily,27,Female,Cannes,2023-01-30,2023-06-16 00:00:00.000000",
    ]


TEXT = st.one_of(st.none(), st.text(
    alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters=""), max_size=12))
ROW = st.tuples(
    st.one_of(st.none(), st.integers(-2**31, 2**31 - 1)),
    TEXT,
    st.one_of(st.none(), st.dates(dt.date(1900, 1, 1), dt.date(2100, 12, 31))),
    st.one_of(st.none(), st.datetimes(dt.datetime(1900, 1, 1), dt.datetime(2100, 12, 31))),
    st.one_of(st.none(), st.floats(allow_nan=False, width=64)),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, max_size=20))
def test_random_rows_round_trip(spark, rows):
    df = spark.createDataFrame(rows, "i int, s string, d date, t timestamp_ntz, f double")
    _, back = _round_trip(spark, df)
    assert Counter(back.collect()) == Counter(df.collect())


def test_other_atomic_types_round_trip(spark):
    import decimal

    rows = [
        (decimal.Decimal("12.34"), True, bytearray(b"\x00\x01,\n"), dt.datetime(2024, 5, 6, 7, 8, 9, 10), 1.5),
        (None, None, None, None, None),
        (decimal.Decimal("-0.01"), False, bytearray(b""), dt.datetime(1999, 12, 31, 23, 59, 59), float("inf")),
    ]
    df = spark.createDataFrame(rows, "m decimal(18,2), b boolean, raw binary, t timestamp, f double")
    _, back = _round_trip(spark, df)
    assert back.schema == df.schema
    assert Counter(back.collect()) == Counter(df.collect())
