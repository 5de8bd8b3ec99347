"""Approximate reports stay within their stated error of the exact values."""

from __future__ import annotations

import bisect
import math

from pyspark.sql import functions as F

from lakeport import jobs


def test_approx_distinct_within_five_percent(spark, sf001):
    got = {(r.table_name, r.column_name): (r.approx_distinct, r.n_rows)
           for r in jobs.approx_distinct_job(spark, sf001).collect()}
    for t in ("raw_src", "landed_src"):
        df = jobs.table(spark, sf001, t)
        exact = df.agg(*[F.count_distinct(c).alias(c) for c in df.columns], F.count(F.lit(1)).alias("_n")).first()
        for c in df.columns:
            est, n = got[(t, c)]
            assert n == exact["_n"]
            assert abs(est - exact[c]) <= 0.05 * exact[c], (t, c, est, exact[c])


def _rank_ok(sorted_vals, value, target, tol):
    lo = bisect.bisect_left(sorted_vals, value) + 1
    hi = bisect.bisect_right(sorted_vals, value)
    return lo - tol <= target <= hi + tol


def test_balanced_splits_ranks(spark, sf001):
    vals = sorted(r[0] for r in jobs.table(spark, sf001, "raw_src").where("empid IS NOT NULL").select("empid").collect())
    n = len(vals)
    rows = sorted(jobs.balanced_splits_job(spark, sf001).collect())
    assert [r.split_no for r in rows] == list(range(1, 16))
    bounds = [r.boundary for r in rows]
    assert bounds == sorted(bounds)
    for r in rows:
        assert _rank_ok(vals, r.boundary, r.split_no * n / 16, 0.01 * n)


def test_load_duration_quantiles_ranks(spark, sf001):
    durations = {}
    for r in jobs.run_table_durations_job(spark, sf001).where("seconds IS NOT NULL").collect():
        durations.setdefault((r.schema_name, r.table_name), []).append(r.seconds)
    rows = jobs.load_duration_quantiles_job(spark, sf001).collect()
    assert len(rows) == len(durations)
    for r in rows:
        vals = sorted(durations[(r.schema_name, r.table_name)])
        n = len(vals)
        assert r.n_loads == n
        tol = max(1, math.ceil(0.01 * n))
        assert _rank_ok(vals, r.p50, 0.5 * n, tol)
        assert _rank_ok(vals, r.p95, 0.95 * n, tol)
