"""Session settings and the shared work area.

Every job that writes intermediate or landed files gets a fresh directory
under the shared folder the cluster names in ``spark.checkpoint.dir``.  On a
cluster that folder lives on shared storage, so files survive the loss of an
executor; a machine-local temporary folder would not.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a load job relies on: zone-less timestamps stay as written, AQE
# re-plans joins and partition counts from runtime sizes and splits skewed
# join partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings above to a session (runtime-settable ones only)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  Only
    when neither is set in a local session, a folder is made and registered as
    the checkpoint dir.  On a cluster that is an error, since executors would
    each write to their own disk.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        base = tempfile.mkdtemp(prefix="lakeport-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused directory path under the shared folder for one job run."""
    return f"{shared_dir(spark)}/lakeport/{name}-{uuid.uuid4().hex[:12]}"
