"""Keep count reports current while appointment rows arrive as a stream.

The batch plans are reused unchanged: the appointments table is swapped for
a streaming read, the static dimensions stay batch DataFrames (stream-static
joins), and the final ``groupBy().count()`` becomes a stateful streaming
aggregation. There is no watermark: a row arriving long after others of its
day still counts in its day, and counts never depend on arrival order.

Progress and aggregation state live in the checkpoint folder, so a restart
resumes from the last committed batch without losing or double counting
rows. Each batch writes the complete counts to a fresh folder and then a
commit marker; readers take the newest committed batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlens.config import Config
from slotlens.sources.schemas import SCHEMAS
from slotlens.sources.tables import TableSet

COMMITS = "_commits"


def _join(*parts: str) -> str:
    return "/".join(p.strip("/") if i else p.rstrip("/") for i, p in enumerate(parts))


def file_pattern(path: str) -> str:
    """A glob that matches exactly ``path`` (a file, or a folder of files).

    The file stream source needs a folder or a glob; a bracket expression
    around the last character turns a plain path into a glob matching only itself.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def stream_appointments(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["appointments"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(file_pattern(path))


def latest_counts(spark: SparkSession, out: str) -> DataFrame:
    """The counts written by the newest committed batch."""
    commits = spark.read.parquet(_join(out, COMMITS))
    last = commits.agg(F.max(F.struct("batch_id", "folder")).alias("m")).first()["m"]
    return spark.read.parquet(_join(out, last["folder"]))


def run_counts(
    spark: SparkSession,
    tables: TableSet,
    plan: Callable[[TableSet, Config], DataFrame],
    cfg: Config,
    appointments_path: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    until_caught_up: bool = True,
) -> DataFrame:
    """Run ``plan`` over a streaming appointments table and return the current counts.

    With ``until_caught_up`` the query processes everything available and
    stops (``availableNow``); otherwise it keeps running and the caller owns
    the returned query's lifetime via ``spark.streams``.
    """
    streamed = tables.replace(appointments=stream_appointments(spark, appointments_path, max_files_per_trigger))
    counts = plan(streamed, cfg)

    def publish(batch: DataFrame, batch_id: int) -> None:
        folder = f"batch={batch_id:012d}-{uuid.uuid4().hex[:8]}"
        batch.write.mode("errorifexists").parquet(_join(out, folder))
        marker = spark.createDataFrame([(batch_id, folder)], "batch_id long, folder string")
        marker.coalesce(1).write.mode("append").parquet(_join(out, COMMITS))

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    if until_caught_up:
        writer.trigger(availableNow=True).start().awaitTermination()
        return latest_counts(spark, out)
    writer.start()
    return counts
