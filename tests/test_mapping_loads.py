"""Loads of the table that a mapping selects."""

from __future__ import annotations

from collections import Counter

import pytest

from lakeport import jobs


@pytest.mark.parametrize("job", [jobs.full_load_csv_job, jobs.convert_landing_format_job, jobs.full_load_parquet_job])
def test_a_table_is_read_back_under_the_catalogs_spelling(spark, tmp_path, job):
    # Made-up rows, rule and catalog entry.
    tables = {
        "raw_src": ([(1, "a"), (1, "a"), (None, "")], "empid int, name string"),
        "selection_rules": ([(1, "1", "1", "selection", "dbo", "raw_src", "include")],
                            "mapping_id bigint, rule_id string, rule_name string, rule_type string, schema_name string, table_name string, rule_action string"),
        "catalog_tables": ([(7, "DBO", "Raw_Src", "BASE TABLE")], "object_id bigint, schema_name string, table_name string, table_type string"),
    }
    for name, (rows, columns) in tables.items():
        spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/{name}.parquet")
    assert Counter(map(tuple, job(spark, str(tmp_path)).collect())) == Counter(tables["raw_src"][0])
