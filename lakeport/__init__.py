"""lakeport: relational tables into a data lake with Spark.

Select tables by rule, scan them in parallel, land them as CSV or Parquet in
run directories published by an append-only ledger, reload, resume or load
incrementally without ever changing what readers see, and check the landed
copy against its source row by row.
"""

__version__ = "0.1.0"
