"""Which files a run reads, so that all its reports see one input version without copying it.

Spark lists a table's files once, when the table is opened. The list is recorded
before that and taken again when the reports are written. If no file came, went
or changed in between, everything was computed from the recorded version.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILES = "table_name string, path string, bytes bigint, changed timestamp"


class InputChanged(RuntimeError):
    """A file of the input was added, removed or rewritten while reports were computed from it."""


def list_files(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Every file of the tables at ``paths``: table_name, path, bytes and changed (the time of its last change)."""
    parts = []
    for name, path in paths.items():
        # The contents are never read, as no column asks for them.
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        parts.append(files.select(F.lit(name).alias("table_name"), "path", F.col("length").alias("bytes"), F.col("modificationTime").alias("changed")))
    return reduce(DataFrame.unionByName, parts)


def fingerprint(files: DataFrame) -> str:
    """A short name for a list of files, whatever their order."""
    each = F.xxhash64("table_name", "path", "bytes", F.unix_micros("changed"))
    row = files.agg(F.count(F.lit(1)), F.coalesce(F.bit_xor(each), F.lit(0)), F.coalesce(F.sum(F.shiftright(each, 24)), F.lit(0))).first()
    return f"{row[0]}-{row[1] & (1 << 64) - 1:016x}{row[2] & (1 << 64) - 1:016x}"


class RecordedFiles:
    """The files of some tables as they were when a run began."""

    def __init__(self, spark: SparkSession, paths: dict[str, str]) -> None:
        self.spark = spark
        self.paths = paths
        self.version = fingerprint(self.now())

    def now(self) -> DataFrame:
        return list_files(self.spark, self.paths)

    def check(self) -> None:
        """Raise InputChanged unless the files are still the recorded ones."""
        if fingerprint(self.now()) != self.version:
            raise InputChanged(f"the files of {', '.join(self.paths)} changed while they were read; run again")
