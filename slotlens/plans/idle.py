"""Where physicians' open roster time goes unused, by local weekday and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotlens.config import Config
from slotlens.functions import rules as R
from slotlens.functions.timefns import MICROS, epoch_micros, floor_div, ntz, utc_of_local_midnight
from slotlens.plans.base import PHYSICIAN, booking_base, role_providers
from slotlens.sources.tables import TableSet

KINDS = ("open", "closed", "booked")


def roster_idle_time(t: TableSet, cfg: Config) -> DataFrame:
    """Offered minutes per physician, weekday and hour, split into withdrawn, used and idle.

    Covers the ``hours_days`` local days before as_of. Time under several blocks
    or bookings of a kind counts once. Offered time under a non-bookable block is
    withdrawn; of the rest, time in an attended or missed booking is used.

    Every interval is cut at full local hours; within one provider's hour, running
    counts of open intervals tell what each stretch between two ends is.
    """
    off = cfg.utc_offset_minutes
    first, last = (utc_of_local_midnight(d, off) for d in (cfg.hours_start, cfg.as_of))
    doctors = role_providers(t, PHYSICIAN, cfg).select("provider_id")

    blocks = t.appointment_blocks.where(R.live() & F.col("is_bookable").isin(0, 1)).join(doctors, "provider_id")
    bookings = booking_base(t, cfg, PHYSICIAN, cfg.hours_start).where(R.touched_outcome().isin("c", "n"))
    spans = blocks.select(
        "provider_id", F.when(F.col("is_bookable") == 1, "open").otherwise("closed").alias("kind"), "start_time", "end_time"
    ).unionByName(bookings.select("provider_id", F.lit("booked").alias("kind"), "start_time", "end_time"))
    spans = spans.where(
        (F.col("end_time") > F.col("start_time")) & (F.col("start_time") < ntz(last)) & (F.col("end_time") > ntz(first))
    )

    shift, hour = off * MICROS["minute"], MICROS["hour"]
    cut = spans.select(
        "provider_id", "kind",
        (epoch_micros(F.greatest("start_time", ntz(first))) + shift).alias("lo"),
        (epoch_micros(F.least("end_time", ntz(last))) + shift).alias("hi"),
    )
    cut = cut.withColumn("hour", F.explode(F.sequence(floor_div(F.col("lo"), hour), floor_div(F.col("hi") - 1, hour))))
    ends = F.array(
        F.struct(F.greatest("lo", F.col("hour") * hour).alias("at"), F.lit(1).alias("step")),
        F.struct(F.least("hi", (F.col("hour") + 1) * hour).alias("at"), F.lit(-1).alias("step")),
    )
    steps = cut.select("provider_id", "hour", "kind", F.inline(ends)).groupBy("provider_id", "hour", "at").agg(
        *[F.sum(F.when(F.col("kind") == k, F.col("step")).otherwise(0)).alias(k) for k in KINDS]
    )

    in_order = Window.partitionBy("provider_id", "hour").orderBy("at")
    stretches = steps.select(
        "provider_id", "hour", (F.lead("at").over(in_order) - F.col("at")).alias("length"),
        *[(F.sum(k).over(in_order) > 0).alias(k) for k in KINDS],
    ).where(F.col("open") & F.col("length").isNotNull())

    def minutes(which=None):
        length = F.col("length") if which is None else F.when(which, F.col("length")).otherwise(0)
        return F.sum(length) / F.lit(MICROS["minute"])

    closed, booked = F.col("closed"), F.col("booked")
    weekday = F.pmod(floor_div(F.col("hour"), 24) + 4, F.lit(7))  # 1970-01-01 was a Thursday
    return stretches.groupBy(
        "provider_id", weekday.cast("int").alias("dow"), F.pmod("hour", F.lit(24)).cast("int").alias("hr")
    ).agg(
        minutes().alias("offered_min"),
        minutes(closed).alias("withdrawn_min"),
        minutes(~closed & booked).alias("used_min"),
        minutes(~closed & ~booked).alias("idle_min"),
    )
