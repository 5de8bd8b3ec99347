"""The same reference comparisons on tables with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from lakeport import jobs
from lakeport.reference_sql import reference_sql

from .compare import assert_same

SQL = reference_sql()


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql_on_odd_tables(spark, odd, name):
    job = getattr(jobs, f"{name}_job")
    assert_same(job(spark, odd), SQL[name], odd)
