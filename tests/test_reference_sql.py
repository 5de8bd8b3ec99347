"""Every library job with reference SQL returns what that SQL returns."""

from __future__ import annotations

import pytest

from lakeport import jobs
from lakeport.reference_sql import reference_sql

from .compare import assert_same

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, sf001, name):
    job = getattr(jobs, f"{name}_job")
    assert_same(job(spark, sf001), SQL[name], sf001)


def test_ledger_anomalies_do_not_depend_on_block_size(spark, sf001):
    from lakeport.operators import ledger

    led = jobs.table(spark, sf001, "load_ledger")
    assert_same(ledger.ledger_anomalies(led, block=64), SQL["ledger_anomalies"], sf001)
    assert_same(ledger.ledger_anomalies(led, block=7), SQL["ledger_anomalies"], sf001)
