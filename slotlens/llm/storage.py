"""Intermediate tables that every executor can read again.

An operator that needs one expensive intermediate more than once writes it as
Parquet under the session's shared checkpoint folder and reads it back. Losing
an executor then costs a re-read, never a recomputation of the whole lineage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from slotlens.session import checkpoint_root

BATCH_BYTES = 4 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A folder that does not exist yet, on storage that all executors share."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def saved(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and return the written table."""
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession) -> None:
    """Hand rows to Python a few megabytes at a time, unless the session has its own limit.

    By default a batch holds 10,000 rows. Of whole texts that is tens of
    megabytes, kept several times over outside the heap, and executors do not
    give this memory back between jobs.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
