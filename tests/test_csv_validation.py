"""Landed CSV files are validated in blocks, with the result of reading them whole."""

from __future__ import annotations

import pytest

from lakeport.operators import checks, sinks
from lakeport.session import fresh_dir

# Made-up rows with line breaks, quotes and blanks inside values.
TEXTS = ["plain", 'say "hi"', "two\nlines", "\n\n", '"\n"', "a,b\r\nc", "", None, " x ", "é\n" * 40]


@pytest.fixture
def small_blocks(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_large_files_are_read_by_many_tasks(spark, small_blocks):
    path = fresh_dir(spark, "t-validate")
    rows = spark.createDataFrame([(i, TEXTS[i % len(TEXTS)]) for i in range(300)], "n int, text string")
    sinks.write_csv(rows.coalesce(1), f"{path}/good")
    sinks.write_csv(rows.where("n < 0").coalesce(1), f"{path}/none")
    line = "7,ok\n"
    for name, fault in (("date", "x,ok\n"), ("short", "7\n"), ("torn", '7,"open\n')):
        spark.createDataFrame([("n,text\n" + line * 300 + fault + line * 300,)], "t string").coalesce(1).write.option("lineSep", "\n").text(f"{path}/{name}")
    found = {r.path.split("/")[-2]: (r.malformed, r.n_rows) for r in checks.validate_csv_files(spark, f"{path}/*", rows.schema).collect()}
    assert found == {"good": (False, 300), "none": (False, 0), "date": (True, None), "short": (True, None), "torn": (True, None)}
    records = checks.csv_records(spark, f"{path}/good")
    assert records.select("record").distinct().count() == records.count() == 301
    blocks = spark.read.text(f"{path}/good").selectExpr("_metadata.file_block_start as b").distinct().count()
    assert blocks > 5
