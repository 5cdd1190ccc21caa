"""Top-1 per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep one row per ``keys``: the first by ``order``.

    Written as ``row_number() == 1`` so Catalyst plans a partial group limit
    before the shuffle, which cuts each hot group down to one row per map task.
    Callers make ``order`` total so the survivor does not depend on input order.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def best_per_key(df: DataFrame, keys: list[str], rank: list[Column], payload: list[str]) -> DataFrame:
    """One row per key holding the smallest ``rank`` struct and its payload.

    An aggregate rather than a window: partial aggregation combines map-side,
    so a key holding a large share of rows never lands whole in one task.
    """
    fields = [r.alias(f"_k{i}") for i, r in enumerate(rank)] + [F.col(c) for c in payload]
    best = F.min(F.struct(*fields)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])
