"""Full loads, increments, reloads and resumed runs of one table, and the files they leave."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeport.operators import checks, landing
from lakeport.plans import loads
from lakeport.plans.ledger_store import Ledger
from lakeport.session import fresh_dir
from lakeport.sources import selection
from lakeport.sources.landed import file_inventory, read_published
from lakeport.sources.tables import TableSource

TABLE = ("dbo", "two words")


def _rows(spark, n):
    return spark.range(n).select("id", F.concat(F.lit("row "), "id").alias("name"))


def _ids(spark, spec):
    return sorted(r["id"] for r in read_published(spark, spec.root, *TABLE).collect())


def _listing(spark, root):
    return spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root).select(
        F.regexp_replace("path", "^file:/+", "/").alias("path"), "length", F.col("modificationTime").alias("modification_time"))


@pytest.mark.parametrize("bookmarks", [{TABLE: "id"}, {}])
def test_increments_go_on_from_full_loads(spark, bookmarks):
    spec = loads.LoadSpec(TableSource(spark, {TABLE: _rows(spark, 10)}), fresh_dir(spark, "t-marks"), bookmarks=bookmarks)
    loads.full_load(spark, spec, tables=[TABLE])
    for n in (13, 17):
        spec.source = TableSource(spark, {TABLE: _rows(spark, n)})
        assert loads.incremental_load(spark, spec, *TABLE, "id")["kind"] == "incremental"
        assert _ids(spark, spec) == list(range(n))
    loads.reload(spark, spec, tables=[TABLE])
    assert loads.incremental_load(spark, spec, *TABLE, "id") is None
    spec.source = TableSource(spark, {TABLE: _rows(spark, 20)})
    assert loads.incremental_load(spark, spec, *TABLE, "id")["n_rows"] == 3
    assert _ids(spark, spec) == list(range(20))


def test_a_stopped_increment_resumes_as_an_increment(spark):
    spec = loads.LoadSpec(TableSource(spark, {TABLE: _rows(spark, 10)}), fresh_dir(spark, "t-stopped"))
    loads.full_load(spark, spec, tables=[TABLE])
    broken = _rows(spark, 15).withColumn("name", F.when(F.col("id") < 12, F.col("name")).otherwise(F.raise_error(F.lit("made-up failure for the test"))))
    failed = loads.incremental_load(spark, spec, *TABLE, "id", source_rows=broken)
    assert failed["state"] == "errored"
    spec.source = TableSource(spark, {TABLE: _rows(spark, 15)})
    with pytest.raises(ValueError, match="bookmark columns"):
        loads.resume(spark, spec, failed["run_id"])
    spec.bookmarks = {TABLE: "id"}
    assert loads.resume(spark, spec, failed["run_id"]).tables[0]["n_rows"] == 5
    assert _ids(spark, spec) == list(range(15))
    # A run whose rows another increment took meanwhile ends without rows.
    spec.source = TableSource(spark, {TABLE: _rows(spark, 20)})
    failed = loads.incremental_load(spark, spec, *TABLE, "id", source_rows=broken.withColumn("id", F.col("id") + 5))
    assert failed["state"] == "errored"
    loads.incremental_load(spark, spec, *TABLE, "id")
    assert loads.resume(spark, spec, failed["run_id"]).tables[0]["n_rows"] == 0
    assert loads.incremental_load(spark, spec, *TABLE, "id") is None
    assert _ids(spark, spec) == list(range(20))


def test_landing_reports_know_the_layout_of_loads(spark):
    spec = loads.LoadSpec(TableSource(spark, {TABLE: _rows(spark, 10)}), fresh_dir(spark, "t-layout"))
    loads.full_load(spark, spec, tables=[TABLE])
    loads.reload(spark, spec, tables=[TABLE])
    found = file_inventory(spark, spec.root).collect()
    assert sum(r["n_rows"] for r in found) == 10
    ledger, files = Ledger(spark, spec.root).read(), _listing(spark, spec.root)
    root = spec.root.removeprefix("file://")
    assert landing.orphan_files(files, ledger.withColumn("path", F.regexp_replace("path", "^file:/+", "/")), root).count() == 0
    counts = landing.landed_part_counts(files, root).collect()
    assert [(r["schema_name"], r["table_name"], r["n_files"]) for r in counts] == [(*TABLE, len(found))]


def test_reports_have_a_row_for_columns_without_values(spark):
    empty = spark.createDataFrame([], "a string, b int")
    nulls = spark.createDataFrame([(None, 1)], "a string, b int")
    for df in (empty, nulls):
        assert [tuple(r) for r in checks.text_risks(df).collect()] == [("a", 0, 0, 0, 0, 0, 0, 0)]
    found = {r["column_name"]: (r["approx_distinct"], r["n_rows"]) for r in checks.approx_distinct({"t": empty}).collect()}
    assert found == {"a": (0, 0), "b": (0, 0)}


def test_mapping_file_selects_its_table(spark, tmp_path):
    file = tmp_path / "mapping.json"
    file.write_text("""{
      "rules": [{"rule-type": "selection", "rule-id": "1", "rule-name": "only", "rule-action": "include",
                 "object-locator": {"schema-name": "sales", "table-name": "order%"}}]
    }""")
    rules = selection.read_mapping(spark, str(file))
    catalog = spark.createDataFrame(
        [(1, "sales", "orders", "BASE TABLE"), (2, "sales", "items", "BASE TABLE"), (3, "dbo", "orders", "BASE TABLE")],
        "object_id bigint, schema_name string, table_name string, table_type string")
    found = selection.select_tables(rules, catalog).collect()
    assert [(r["schema_name"], r["table_name"]) for r in found] == [("sales", "orders")]
