"""The interval operators applied to the shared events table.

Each event with a timestamp, a user and a positive value is the interval from
``ts`` to ``ts + value`` minutes, truncated to the microsecond.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlens.functions.timefns import MICROS
from slotlens.operators.intervals import split_by_hour
from slotlens.operators.tiling import greedy_tile


def event_intervals(events: DataFrame) -> DataFrame:
    e = events.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull() & (F.col("value") > 0))
    e = e.where(F.col("value") < float("inf"))  # NaN counts as larger than infinity
    length = (F.col("value") * F.lit(MICROS["minute"])).cast("long")
    return e.select(
        "event_id", "user_id", F.col("ts").alias("start_ts"),
        F.timestamp_add("MICROSECOND", length, F.col("ts")).alias("end_ts"), length.alias("_len"),
    )


def event_interval_tiling(events: DataFrame, bin_minutes: int = 24 * 60) -> DataFrame:
    """Greedy tiling per user: by start, then longer first, then smaller event id.

    Exact repeats of an event collapse first; the sweep would drop the copy anyway.
    """
    iv = event_intervals(events).distinct()
    kept = greedy_tile(iv, ["user_id"], "start_ts", "end_ts", [-F.col("_len"), F.col("event_id")], bin_minutes)
    return kept.select("event_id", "user_id", "start_ts", "end_ts")


def event_hour_split(events: DataFrame) -> DataFrame:
    """Minutes per user and hour of day of the event's own date; time past its midnight is dropped."""
    parts = split_by_hour(event_intervals(events), "start_ts", "end_ts", "micros")
    return (
        parts.groupBy("user_id", "hr")
        .agg(F.sum("part").alias("_us"))
        .where(F.col("_us") > 0)
        .select("user_id", "hr", (F.col("_us") / F.lit(float(MICROS["minute"]))).alias("minutes"))
    )
