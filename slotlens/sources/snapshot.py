"""Publishing report results as versioned snapshots.

Layout under a publish root::

    <root>/<name>/run=<run_id>/<report>/     report rows (Parquet), one folder per run
    <root>/<name>/_manifest/run=<run_id>/    one row per report: report, rows, as_of, version, inputs, published

Every run writes to a fresh folder and nothing is ever overwritten or
deleted. A version becomes visible only when its manifest is written, after
all its reports. A run stopped midway leaves an unreferenced folder that
readers ignore; starting it again publishes a complete new run. Only Spark's
own writers touch storage, so this works on any Hadoop-compatible file system.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, LongType, MapType, StringType, StructField, StructType

from slotlens.operators.lifecycle import cut_lineage

# A report that is compared with its next version keeps a digest for each bucket of its rows.
BUCKET, BUCKETS, DIGESTS = "_bucket", 1024, "bucket_digests"

MANIFEST = StructType(
    [
        StructField("report", StringType()),
        StructField("rows", LongType()),
        StructField("as_of", DateType()),
        StructField("version", LongType()),
        StructField("inputs", StringType()),
        StructField("published", StringType()),
    ]
)
# Manifest rows as read across runs: the run id comes from the folder name.
MANIFEST_RUNS = StructType(MANIFEST.fields + [StructField("run", StringType())])


def _join(*parts: str) -> str:
    return "/".join(p.strip("/") if i else p.rstrip("/") for i, p in enumerate(parts))


def _manifests(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    path = _join(root, name, "_manifest")
    try:
        return spark.read.schema(MANIFEST_RUNS).parquet(path)
    except Exception as exc:
        text = str(exc)
        if "PATH_NOT_FOUND" in text or "does not exist" in text:
            return None
        raise


def latest_run(spark: SparkSession, root: str, name: str) -> tuple[int, str] | None:
    """(version, run id) of the newest committed run, or None before the first."""
    m = _manifests(spark, root, name)
    if m is None:
        return None
    row = m.agg(F.max(F.struct("version", "run")).alias("v")).first()["v"]
    return None if row is None else (row["version"], row["run"])


def read_report(spark: SparkSession, root: str, name: str, report: str) -> DataFrame:
    last = latest_run(spark, root, name)
    if last is None:
        raise FileNotFoundError(f"nothing published under {name}")
    return spark.read.parquet(_join(root, name, f"run={last[1]}", report)).drop(BUCKET)


def read_manifest(spark: SparkSession, root: str, name: str) -> DataFrame:
    last = latest_run(spark, root, name)
    if last is None:
        raise FileNotFoundError(f"nothing published under {name}")
    path = _join(root, name, "_manifest", f"run={last[1]}")
    return spark.read.schema(MANIFEST).parquet(path).select("report", "rows", "as_of", "published")


def write_snapshot(
    spark: SparkSession,
    reports: dict[str, DataFrame],
    root: str,
    name: str,
    as_of: dt.date,
    inputs: str = "",
    check: Callable[[], None] | None = None,
    utc_offset_minutes: int = 0,
    file_format: str = "parquet",
) -> DataFrame:
    """Write every report to a fresh run folder, then commit the manifest.

    ``inputs`` names the input version that the reports were computed from, and
    ``check`` may raise an error if that version changed since. Returns the
    manifest rows (report, rows, as_of). Row counts are read back from the
    written files, so they describe exactly what was published. The manifest
    also holds the local time of publishing, to the minute. If any report or the
    check fails, no manifest is written and the snapshot is unchanged.
    """
    last = latest_run(spark, root, name)
    version = 0 if last is None else last[0] + 1
    run = uuid.uuid4().hex[:16]
    rows = []
    for report, df in reports.items():
        path = _join(root, name, f"run={run}", report)
        df.write.mode("errorifexists").format(file_format).save(path)
        rows.append((report, spark.read.format(file_format).load(path).count(), as_of, version, inputs))
    if check is not None:
        check()
    zone = dt.timezone(dt.timedelta(minutes=utc_offset_minutes))
    published = dt.datetime.now(zone).strftime("%Y-%m-%d %H:%M")
    rows = [(*row, published) for row in rows]
    manifest = spark.createDataFrame(rows, MANIFEST)
    manifest.coalesce(1).write.mode("errorifexists").parquet(_join(root, name, "_manifest", f"run={run}"))
    return spark.createDataFrame([r[:3] for r in rows], "report string, rows bigint, as_of date")


def snapshot_diff(old: DataFrame, new: DataFrame, ignore: tuple[str, ...] = ()) -> DataFrame:
    """Rows of ``new`` not matched in ``old`` ('added') and the reverse ('removed').

    Whole rows are matched with multiplicity; order is ignored; columns in
    ``ignore`` (such as an update stamp) take no part.
    """
    cols = [c for c in new.columns if c not in ignore]
    changed = _signed_counts(old, new, cols).where(F.col("_n") != 0)
    side = F.when(F.col("_n") > 0, "added").otherwise("removed")
    return _repeated(changed, F.abs("_n")).select(side.alias("side"), *cols)


def _signed_counts(old: DataFrame, new: DataFrame, cols: list[str]) -> DataFrame:
    """Each distinct row with ``_n``: its copies in ``new`` less those in ``old``."""
    both = new.select(*cols, F.lit(1).alias("_n")).unionByName(old.select(*cols, F.lit(-1).alias("_n")))
    return both.groupBy(*cols).agg(F.sum("_n").alias("_n"))


def _row_hash(df: DataFrame, cols: list[str], seed: int) -> Column:
    """A 64-bit hash of each row. Spark's hash skips nulls, so which values are null is hashed as well."""
    nested = (ArrayType, MapType, StructType)
    values = [F.to_json(c) if isinstance(df.schema[c].dataType, nested) else F.col(c) for c in cols]
    return F.xxhash64(F.lit(seed), *values, *[F.col(c).isNull() for c in cols])


def in_buckets(df: DataFrame, cols: list[str]) -> DataFrame:
    """``df`` with the bucket of each row, by a hash of ``cols``."""
    return df.withColumn(BUCKET, F.pmod(_row_hash(df, cols, 0), F.lit(BUCKETS)).cast("int"))


def bucket_digests(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows and digest per bucket. The digest is a sum of row hashes, so order doesn't matter and copies count."""
    digest = F.sum(_row_hash(df, cols, 1).cast("decimal(28,0)")).alias("digest")
    return df.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("rows"), digest)


def changed_buckets(old: DataFrame, new: DataFrame) -> list[int]:
    """Buckets, of BUCKETS at most, whose digests differ; equal ones hold the same rows but for a chance of about 2**-64."""
    one_sided = old.unionByName(new).groupBy(BUCKET, "rows", "digest").agg(F.count(F.lit(1)).alias("_n")).where("_n = 1")
    return sorted(r[BUCKET] for r in one_sided.select(BUCKET).distinct().collect())


def _repeated(df: DataFrame, times: Column, chunk: int = 10_000) -> DataFrame:
    """Each row ``times`` times, made in chunks so that no long array is held."""
    chunks = df.withColumn("_left", F.explode(F.sequence(times, F.lit(1).cast("long"), F.lit(-chunk).cast("long"))))
    return chunks.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.least("_left", F.lit(chunk))))).drop(
        "_left", "_copy"
    )


def _to_compare(spark: SparkSession, root: str, name: str, df: DataFrame, digests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of the published version and of ``df`` that can differ."""
    if read_manifest(spark, root, name).where(F.col("report") == DIGESTS).isEmpty():
        return read_report(spark, root, name, name), df  # published without digests
    run = latest_run(spark, root, name)[1]
    kept = spark.read.schema(digests.schema).parquet(_join(root, name, f"run={run}", DIGESTS))
    differ = F.col(BUCKET).isin(changed_buckets(kept, digests))
    return spark.read.parquet(_join(root, name, f"run={run}", name)).where(differ), df.where(differ)


def publish_if_changed(
    spark: SparkSession,
    df: DataFrame,
    root: str,
    name: str,
    as_of: dt.date,
    ignore: tuple[str, ...] = (),
    **options,
) -> DataFrame:
    """Publish ``df`` as a new version of ``name`` only if its rows changed.

    Returns one row: report, added, removed, published. When nothing changed
    the previous version stays the published one and nothing is written.
    Versions are compared by the digests of their buckets first, and only rows
    of buckets that differ are read from the previous version.
    ``options`` are those of write_snapshot.
    """
    cols = [c for c in df.columns if c not in ignore]
    df = cut_lineage(spark, in_buckets(df, cols))  # what is compared is what is published
    digests = cut_lineage(spark, bucket_digests(df, cols))
    last = latest_run(spark, root, name)
    if last is None:
        added, removed, changed = df.count(), 0, True
    else:
        before, after = _to_compare(spark, root, name, df, digests)
        signed = _signed_counts(before, after, cols)
        more, less = F.greatest(F.col("_n"), F.lit(0)), F.greatest(-F.col("_n"), F.lit(0))
        added, removed = signed.agg(F.coalesce(F.sum(more), F.lit(0)), F.coalesce(F.sum(less), F.lit(0))).first()
        changed = added + removed > 0
    if changed:
        # Sorted by bucket, so that the next comparison skips the pages of all other buckets.
        write_snapshot(spark, {name: df.sortWithinPartitions(BUCKET), DIGESTS: digests}, root, name, as_of, **options)
    return spark.createDataFrame(
        [(name, int(added), int(removed), bool(changed))],
        "report string, added bigint, removed bigint, published boolean",
    )


def output_root(spark: SparkSession, purpose: str) -> str:
    """Default publish folder: ``slotlens.output.dir``, else in the warehouse, which outlasts the session."""
    base = spark.conf.get("slotlens.output.dir", None) or _join(spark.conf.get("spark.sql.warehouse.dir"), "slotlens")
    return _join(base, purpose)
