"""Derived rates: ratios of sums, NULL when the denominator is zero."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotlens.config import Config
from slotlens.functions import rules as R
from slotlens.functions.timefns import local_date
from slotlens.plans import booking, hours, risk, therapy
from slotlens.plans.base import PHYSICIAN, THERAPIST, booking_base
from slotlens.sources.tables import TableSet


def _ratio(num, den):
    return F.try_divide(num.cast("double"), den.cast("double"))


def utilization_rates(t: TableSet, cfg: Config) -> DataFrame:
    """Therapist shrinkage share of offered slots, and gross and net use of available slots per channel."""
    u = therapy.therapist_slot_utilization(t, cfg)
    s = u.groupBy("therapist", "channel").agg(
        F.sum("slots").alias("available"), F.sum("sh_slots").alias("shrunk"),
        *[F.sum(f"{c}_slots").alias(c) for c in ("g_off", "n_off", "g_on", "n_on")],
    )
    return s.select(
        "therapist", "channel", (F.col("available") + F.col("shrunk")).alias("offered"), "available", "shrunk",
        _ratio(F.col("shrunk"), F.col("available") + F.col("shrunk")).alias("shrink_rate"),
        _ratio(F.col("g_off"), F.col("available")).alias("gross_off_rate"),
        _ratio(F.col("n_off"), F.col("available")).alias("net_off_rate"),
        _ratio(F.col("g_on"), F.col("available")).alias("gross_on_rate"),
        _ratio(F.col("n_on"), F.col("available")).alias("net_on_rate"),
    )


def fill_curve(t: TableSet, cfg: Config) -> DataFrame:
    """Share of each physician's bookings made at least d days ahead, d = 0..15."""
    h = booking.lead_day_histogram(t, cfg).groupBy("provider_id", "lead_d").agg(F.sum("n").alias("n"))
    grid = h.select("provider_id").distinct().withColumn("d", F.explode(F.sequence(F.lit(0), F.lit(15))))
    g = grid.join(h.withColumnRenamed("lead_d", "d"), ["provider_id", "d"], "left").fillna(0, ["n"])
    down = Window.partitionBy("provider_id").orderBy(F.col("d").desc()).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("provider_id")
    g = g.select("provider_id", "d", F.sum("n").over(down).alias("at_least"), F.sum("n").over(whole).alias("total"))
    return g.withColumn("share", _ratio(F.col("at_least"), F.col("total")))


def cohort_risk_rates(t: TableSet, cfg: Config) -> DataFrame:
    """No-show, late-release and refill rates per physician cohort."""
    keys = ["provider_id", "typ", "channel", "program", "bucket"]
    c = risk.risk_cohorts(t, cfg).groupBy(*keys).agg(
        F.sum("n").alias("bookings"),
        F.sum(F.when(F.col("outcome") == "n", F.col("n")).otherwise(0)).alias("_ns"),
        F.sum(F.when(F.col("late") == 1, F.col("n")).otherwise(0)).alias("_late"),
    )
    r = risk.release_refill(t, cfg)
    j = c.join(r, keys, "left").fillna(0, ["released", "refilled"])
    return j.select(
        *keys, "bookings",
        _ratio(F.col("_ns"), F.col("bookings")).alias("no_show_rate"),
        _ratio(F.col("_late"), F.col("bookings")).alias("late_rate"),
        F.col("released").cast("long").alias("released"), F.col("refilled").cast("long").alias("refilled"),
        _ratio(F.col("refilled"), F.col("released")).alias("refill_rate"),
    )


# Durations used when a provider has no configured length for a booking's type.
DEFAULT_MINUTES = {PHYSICIAN: 10, THERAPIST: 40}


def hours_utilization(t: TableSet, cfg: Config) -> DataFrame:
    """Booked minutes over bookable minutes net of shrinkage, per provider and local day.

    Booked minutes count bookings that were attended or missed (outcome c or
    n), each at the provider's configured duration for its type code and
    program, falling back to the code's 'any' program and then to a default.
    Days with bookings but no bookable block are listed too.
    Rows: role, provider_id, dt, block_mins, shrink_mins, net_mins,
    booked_mins, utilization (NULL when net_mins is not positive).
    """
    parts = []
    for role, blocks, shrink, durations in (
        (PHYSICIAN, hours.doctor_block_minutes, hours.doctor_shrinkage, hours.doctor_slot_durations),
        (THERAPIST, hours.therapist_block_minutes, hours.therapist_shrinkage, hours.therapist_slot_durations),
    ):
        b = booking_base(t, cfg, role, cfg.hours_start)
        outcome = R.touched_outcome() if role == PHYSICIAN else R.released_outcome()
        b = b.where(outcome.isin("c", "n")).select(
            "provider_id", "code", F.coalesce("program", F.lit("any")).alias("program"),
            local_date("start_time", cfg.utc_offset_minutes).alias("dt"),
        )
        dur = durations(t, cfg)
        if "code" not in dur.columns:
            dur = dur.withColumn("code", F.lit(cfg.therapy_codes[0]))
        exact = dur.select("provider_id", "code", "program", F.col("mins").alias("_exact"))
        anyp = dur.where(F.col("program") == "any").select("provider_id", "code", F.col("mins").alias("_any"))
        booked = (
            b.join(exact, ["provider_id", "code", "program"], "left")
            .join(anyp, ["provider_id", "code"], "left")
            .select("provider_id", "dt", F.coalesce("_exact", "_any", F.lit(DEFAULT_MINUTES[role])).alias("_m"))
            .groupBy("provider_id", "dt").agg(F.sum("_m").alias("booked_mins"))
        )
        blk = blocks(t, cfg).select("provider_id", "dt", F.col("mins").alias("block_mins"))
        sh = shrink(t, cfg).select("provider_id", "dt", F.col("mins").alias("shrink_mins"))
        day = blk.join(sh, ["provider_id", "dt"], "left").join(booked, ["provider_id", "dt"], "full")
        day = day.fillna(0, ["block_mins", "shrink_mins", "booked_mins"]).withColumn("role", F.lit(role.removeprefix("is_")))
        parts.append(day)
    out = parts[0].unionByName(parts[1])
    net = F.col("block_mins") - F.col("shrink_mins")
    return out.select(
        "role", "provider_id", "dt", "block_mins", "shrink_mins", net.alias("net_mins"),
        F.col("booked_mins").cast("long").alias("booked_mins"),
        F.when(net > 0, _ratio(F.col("booked_mins"), net)).alias("utilization"),
    )
