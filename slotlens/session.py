"""Session settings the reports are written for."""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    # Runtime re-planning: coalesce small shuffle partitions, split skewed
    # join partitions, and switch joins to broadcast once a side proves small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # The tables hold zone-less UTC values; pin the session zone so any
    # zoned conversion Spark makes internally is the identity.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str | None = None, app: str = "slotlens", **conf: str) -> SparkSession:
    """A session with the recommended settings plus any overrides."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The folder lineage is cut in: the session's ``spark.checkpoint.dir``.

    Without one, a folder in the warehouse, which a cluster shares as well.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(found)
        return found
    sc.setCheckpointDir(spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/slotlens-checkpoints")
    return sc.getCheckpointDir()
