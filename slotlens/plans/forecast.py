"""Overbooking forecast: how many coming physician bookings will end as empty
slots, and how well the same forecast would have done in past weeks.

A booking is lost when the patient missed it or released it too late to
resell, and kept when it was completed; timely releases are left out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlens.config import Config
from slotlens.functions import rules as R
from slotlens.functions.timefns import MICROS, epoch_micros, local_date, on_local_dates
from slotlens.plans.base import PHYSICIAN, role_providers, types_with_codes
from slotlens.plans.risk import risk_base
from slotlens.sources.tables import TableSet

COHORT = ["typ", "channel", "program", "bucket"]
BACKTEST_WEEKS = 8


def _ended_bookings(t: TableSet, cfg: Config) -> DataFrame:
    """Lost (1) or kept (0) bookings by cohort and local start date."""
    lost = F.when((F.col("outcome") == "n") | (F.col("late") == 1), 1).when(F.col("outcome") == "c", 0)
    b = risk_base(t, cfg).select(
        "typ", "channel", F.col("program_label").alias("program"), "bucket",
        local_date("start_time", cfg.utc_offset_minutes).alias("dt"), lost.alias("lost"),
    )
    return b.where(F.col("lost").isNotNull())


def _with_rates(bookings: DataFrame, history: DataFrame, mondays: list[dt.date], cfg: Config) -> DataFrame:
    """Add ``rate`` to bookings that carry a cohort and ``as_of``, one of the given dates.

    The rate of a date comes from the ``risk_days`` days before it: that of the
    cohort, or of all bookings where the cohort has none. History is summed per
    cohort and day before it is dealt to the dates, so few rows are copied.
    """
    days = history.groupBy(*COHORT, "dt").agg(F.sum("lost").alias("lost"), F.count("lost").alias("n"))
    dates = F.array(*[F.lit(d) for d in mondays])
    seen_from = F.filter(dates, lambda d: (F.col("dt") < d) & (F.col("dt") >= F.date_sub(d, cfg.risk_days)))
    sums = days.withColumn("as_of", F.explode(seen_from)).groupBy("as_of", *COHORT).agg(
        F.sum("lost").alias("lost"), F.sum("n").alias("n")
    )
    cohorts = sums.select("as_of", *COHORT, (F.col("lost") / F.col("n")).alias("_own"))
    overall = sums.groupBy("as_of").agg((F.sum("lost") / F.sum("n")).alias("_all"))
    rated = bookings.join(cohorts, ["as_of", *COHORT], "left").join(overall, "as_of", "left")
    return rated.withColumn("rate", F.coalesce("_own", "_all")).drop("_own", "_all")


def _minutes(start: str, end: str) -> Column:
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(MICROS["minute"])


def overbooking_forecast(t: TableSet, cfg: Config) -> DataFrame:
    """Expected lost bookings and minutes per physician, day and type group in the week from as_of.

    Counts live bookings still scheduled; those that share a start all count.
    """
    off = cfg.utc_offset_minutes
    coming = t.appointments.where(
        R.live() & (F.col("status") == "SCHEDULED")
        & on_local_dates("start_time", cfg.as_of, cfg.as_of + dt.timedelta(days=6), off)
    )
    coming = coming.join(types_with_codes(t, cfg.physician_codes, cfg), "type_id")
    coming = coming.join(role_providers(t, PHYSICIAN, cfg).select("provider_id"), "provider_id").select(
        "provider_id", local_date("start_time", off).alias("dt"), R.type_group_by_code("code").alias("typ"),
        R.channel("mode").alias("channel"), R.program_label("program").alias("program"),
        R.lead_bucket7(cfg).alias("bucket"), _minutes("start_time", "end_time").alias("mins"),
        F.lit(cfg.as_of).alias("as_of"),
    )
    rated = _with_rates(coming, _ended_bookings(t, cfg), [cfg.as_of], cfg)
    return rated.groupBy("provider_id", "dt", "typ").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum("rate").alias("expected_lost"),
        F.sum(F.col("rate") * F.col("mins")).alias("expected_lost_min"),
    )


def overbooking_backtest(t: TableSet, cfg: Config) -> DataFrame:
    """Expected against actual losses of the eight full weeks before as_of, by lead bucket.

    Each week is forecast from the bookings that started before its Monday.
    ``brier`` is the mean squared distance between rate and result.
    """
    mondays = [cfg.week_first - dt.timedelta(weeks=k) for k in reversed(range(BACKTEST_WEEKS))]
    ended = _ended_bookings(t, cfg.with_as_of(mondays[0]))
    tested = ended.where(F.col("dt").between(F.lit(mondays[0]), F.lit(cfg.week_last)))
    tested = tested.withColumn("as_of", F.trunc("dt", "week"))
    rated = _with_rates(tested, ended, mondays, cfg)
    return rated.groupBy(F.col("as_of").alias("week_start"), "bucket").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum("rate").alias("expected_lost"),
        F.sum("lost").cast("long").alias("actual_lost"),
        F.avg(F.pow(F.col("rate") - F.col("lost"), F.lit(2))).alias("brier"),
    )
