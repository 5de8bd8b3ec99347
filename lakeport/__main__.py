"""Run one ready-made job over a folder of tables and write its result.

    spark-submit --py-files lakeport.zip lakeport/__main__.py JOB FOLDER OUTPUT [--format parquet|csv]
    python -m lakeport load_stats /data/tables /data/reports/load_stats

JOB is a job name from ``lakeport.jobs`` without its ``_job`` suffix.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from lakeport import jobs


def job_names() -> list[str]:
    return sorted(n[: -len("_job")] for n in dir(jobs) if n.endswith("_job"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lakeport", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder", help="folder holding the <table>.parquet inputs")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"lakeport-{args.job}").getOrCreate()
    result = getattr(jobs, f"{args.job}_job")(spark, args.folder)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", "true").csv(args.output)
    else:
        writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
