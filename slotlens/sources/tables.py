"""Loading the clinic tables with their declared schemas.

``load_tables`` opens each table lazily; nothing is read until a report runs.
``record_tables`` also records the files, so that reports published together
can be checked to come from one input version. ``stage_tables`` writes typed
copies, for tables that are not files or have to be kept as they are now.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slotlens.sources.files import RecordedFiles
from slotlens.sources.schemas import SCHEMAS, TABLE_NAMES


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or stores it with another type."""


def _path(source: str, name: str) -> str:
    source = source.rstrip("/")
    return f"{source}/{name}.parquet" if not source.endswith(".parquet") else source


def check_schema(name: str, found: StructType, declared: StructType) -> None:
    """Raise SchemaMismatch unless every declared column exists with its type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"{f.name} is {have[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, path: str, name: str, check: bool = True) -> DataFrame:
    """Read one table, verify its footer schema and project the declared columns."""
    declared = SCHEMAS[name]
    raw = spark.read.parquet(path)
    if check:
        check_schema(name, raw.schema, declared)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


@dataclass
class TableSet:
    """The nine clinic tables of one input version."""

    frames: dict[str, DataFrame]
    version: str = ""
    files: RecordedFiles | None = None
    _counts: dict[str, int] = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        frames = self.__dict__.get("frames", {})
        if name in frames:
            return frames[name]
        raise AttributeError(name)

    def __getitem__(self, name: str) -> DataFrame:
        return self.frames[name]

    def rows(self, name: str) -> int:
        """Row count of a table, computed once (a footer-only scan for Parquet)."""
        if name not in self._counts:
            self._counts[name] = self.frames[name].count()
        return self._counts[name]

    def replace(self, **frames: DataFrame) -> "TableSet":
        merged = dict(self.frames)
        merged.update(frames)
        return TableSet(merged, self.version, self.files)

    def check_unchanged(self) -> None:
        """Raise InputChanged if recorded files changed since the tables were opened."""
        if self.files is not None:
            self.files.check()


def load_tables(
    spark: SparkSession,
    source: str | dict[str, DataFrame],
    check: bool = True,
    names: tuple[str, ...] = TABLE_NAMES,
) -> TableSet:
    """Open the clinic tables from a folder of ``<name>.parquet`` files, or
    adopt caller-supplied DataFrames (for example JDBC reads) by name."""
    frames = {}
    for name in names:
        if isinstance(source, dict):
            df = source[name]
            if check:
                check_schema(name, df.schema, SCHEMAS[name])
            frames[name] = df.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields])
        else:
            frames[name] = read_table(spark, _path(source, name), name, check)
    version = "" if isinstance(source, dict) else str(source)
    return TableSet(frames, version)


def record_tables(spark: SparkSession, source: str | dict[str, DataFrame], root: str) -> TableSet:
    """Open the clinic tables as one input version.

    The files of a folder are recorded and read in place. DataFrames have no
    files that could be checked, so typed copies are written under ``root``.
    """
    if isinstance(source, dict):
        return stage_tables(spark, load_tables(spark, source), root)
    files = RecordedFiles(spark, {name: _path(source, name) for name in TABLE_NAMES})
    return TableSet(load_tables(spark, source).frames, files.version, files)


# Tables kept as the last publish saw them, each as ``prior_<name>``.
PRIOR_TABLES = ("providers", "type_configs", "block_type_maps", "roster_slots", "appointments")


def load_prior_tables(spark: SparkSession, source: str | dict[str, DataFrame], current: TableSet) -> TableSet:
    """``current`` with the prior tables in place of those they are named after."""
    if isinstance(source, dict):
        source = {name: source[f"prior_{name}"] for name in PRIOR_TABLES}
        return current.replace(**load_tables(spark, source, names=PRIOR_TABLES).frames)
    return current.replace(**{name: read_table(spark, _path(source, f"prior_{name}"), name) for name in PRIOR_TABLES})


def stage_tables(spark: SparkSession, tables: TableSet, root: str, version: str | None = None) -> TableSet:
    """Write typed copies under ``root/<version>/<table>`` and reopen them.

    Every report built from the returned set reads the same frozen copy.
    Each call writes a fresh version folder (never overwriting), so a stopped
    run leaves an unreferenced copy and a restart stages a complete new one.
    """
    version = version or uuid.uuid4().hex[:12]
    base = f"{root.rstrip('/')}/{version}"
    frames = {}
    for name, df in tables.frames.items():
        path = f"{base}/{name}"
        if "start_time" in df.columns:  # files of adjoining dates, so that a report's range skips the others
            df = df.repartitionByRange("start_time").sortWithinPartitions("start_time")
        df.write.mode("errorifexists").parquet(path)
        frames[name] = spark.read.schema(SCHEMAS[name]).parquet(path)
    return TableSet(frames, version)


def table_counts(spark: SparkSession, tables: TableSet) -> DataFrame:
    """One row per table with the number of rows read, every row kept."""
    parts = [df.groupBy().count().select(F.lit(name).alias("table_name"), F.col("count").alias("rows"))
             for name, df in tables.frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
