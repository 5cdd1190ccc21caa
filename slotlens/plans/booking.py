"""Physician booking analysis: lead time, demand, creation time, competition,
reschedules and recovery. Outcomes use the *touched* rule (an edit after the
start marks a no-show). Also the daily outcome cubes of the hours reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlens.config import Config
from slotlens.functions import rules as R
from slotlens.functions.timefns import clamp, local_date, local_dow, local_hour, since_local_day, week_start
from slotlens.operators import lifecycle as LC
from slotlens.operators.counting import count_all, count_by
from slotlens.plans.base import PHYSICIAN, THERAPIST, booking_base
from slotlens.sources.tables import TableSet


def _touched_base(t: TableSet, cfg: Config) -> DataFrame:
    return booking_base(t, cfg, PHYSICIAN, cfg.booking_start).withColumn("outcome", R.touched_outcome())


def _count(df: DataFrame, *keys) -> DataFrame:
    return count_by(df, keys)


# What the plain counts over the touched base are grouped by.
COUNTED_BY = {
    "lead_time_cohorts": ("provider_id", "name", "typ", "channel", "program", "bucket", "outcome"),
    "demand_by_hour": ("provider_id", "hr", "outcome"),
    "demand_by_weekday": ("provider_id", "dow", "outcome"),
    "booking_creation_hour": ("provider_id", "created_hr", "same_day"),
    "lead_day_histogram": ("provider_id", "lead_d", "outcome"),
    "lead_by_hour": ("provider_id", "hr", "lead_grp", "outcome"),
    "lead_by_channel_week": ("provider_id", "channel", "wk", "lead_grp", "outcome"),
    "slot_competition": ("provider_id", "start_time"),
    "serial_reschedulers": ("provider_id", "patient_id", "status"),
}


def _counted_columns(t: TableSet, cfg: Config) -> DataFrame:
    """The touched base with every column that its counts are grouped by."""
    off = cfg.utc_offset_minutes
    return _touched_base(t, cfg).select(
        "provider_id", "name", "typ", "channel", F.col("program_label").alias("program"), "outcome", "start_time",
        "patient_id", "status",
        R.lead_bucket8(cfg).alias("bucket"),
        R.lead_group(cfg).alias("lead_grp"),
        clamp(R.lead_days(cfg), 0, 15).alias("lead_d"),
        local_hour("start_time", off).alias("hr"),
        local_dow("start_time", off).alias("dow"),
        week_start("start_time", off).alias("wk"),
        local_hour("created_at", off).alias("created_hr"),
        F.when(local_date("created_at", off) == local_date("start_time", off), 1).otherwise(0).alias("same_day"),
    )


def _finished(name: str, counts: DataFrame) -> DataFrame:
    """A report from its counts: most are the report already."""
    if name == "booking_creation_hour":
        return counts.withColumnRenamed("created_hr", "hr")
    if name == "slot_competition":
        by = ("provider_id", F.least(F.col("n"), F.lit(4)).alias("cnt_b"))
        return counts.groupBy(*by).agg(F.count(F.lit(1)).alias("n_slots"))
    if name == "serial_reschedulers":
        by = ("provider_id", F.least(F.col("n"), F.lit(4)).alias("rc_b"))
        moved = counts.where(F.col("status") == "RESCHEDULED").groupBy(*by)
        return moved.agg(F.count(F.lit(1)).alias("patients"), F.sum("n").alias("reschedules"))
    return counts


def _counted(t: TableSet, cfg: Config, name: str) -> DataFrame:
    return _finished(name, count_by(_counted_columns(t, cfg), COUNTED_BY[name]))


def counted_together(t: TableSet, cfg: Config) -> dict[str, DataFrame]:
    """All reports of COUNTED_BY from one pass over the bookings."""
    return {name: _finished(name, counts) for name, counts in count_all(_counted_columns(t, cfg), COUNTED_BY).items()}


def doctor_daily_outcomes(t: TableSet, cfg: Config) -> DataFrame:
    off = cfg.utc_offset_minutes
    b = booking_base(t, cfg, PHYSICIAN, cfg.hours_start).select(
        "provider_id",
        local_date("start_time", off).alias("dt"),
        "typ",
        "channel",
        F.col("program_label").alias("program"),
        R.touched_outcome().alias("outcome"),
    )
    return _count(b, "provider_id", "dt", "typ", "channel", "program", "outcome")


def therapist_daily_outcomes(t: TableSet, cfg: Config) -> DataFrame:
    off = cfg.utc_offset_minutes
    b = booking_base(t, cfg, THERAPIST, cfg.hours_start).select(
        "provider_id",
        local_date("start_time", off).alias("dt"),
        "channel",
        F.col("program_label").alias("program"),
        R.untagged("program").alias("untagged"),
        R.released_outcome().alias("outcome"),
    )
    return _count(b, "provider_id", "dt", "channel", "program", "untagged", "outcome")


def therapist_untagged_outcomes(t: TableSet, cfg: Config, daily: DataFrame | None = None) -> DataFrame:
    """The untagged rows of the therapist daily outcomes, as their own table.

    A subset of that report's rows: untagged bookings all carry program SH,
    so dropping the two columns leaves each key once. ``daily`` is that report,
    when it is there already.
    """
    d = therapist_daily_outcomes(t, cfg) if daily is None else daily
    return d.where(F.col("untagged") == 1).select("provider_id", "dt", "channel", "outcome", "n")


def lead_time_cohorts(t: TableSet, cfg: Config) -> DataFrame:
    """Bookings by how far ahead they were made."""
    return _counted(t, cfg, "lead_time_cohorts")


def demand_by_hour(t: TableSet, cfg: Config) -> DataFrame:
    """Bookings by local hour of their start."""
    return _counted(t, cfg, "demand_by_hour")


def demand_by_weekday(t: TableSet, cfg: Config) -> DataFrame:
    """Bookings by local weekday of their start; 0 is Sunday."""
    return _counted(t, cfg, "demand_by_weekday")


def booking_creation_hour(t: TableSet, cfg: Config) -> DataFrame:
    """Bookings by the local hour they were made in, and whether that was on their own day."""
    return _counted(t, cfg, "booking_creation_hour")


def lead_day_histogram(t: TableSet, cfg: Config) -> DataFrame:
    """Bookings by whole days of lead time, from 0 to 15."""
    return _counted(t, cfg, "lead_day_histogram")


def lead_by_hour(t: TableSet, cfg: Config) -> DataFrame:
    """Bookings by local start hour and lead group."""
    return _counted(t, cfg, "lead_by_hour")


def lead_by_channel_week(t: TableSet, cfg: Config) -> DataFrame:
    """Bookings by channel, local week and lead group."""
    return _counted(t, cfg, "lead_by_channel_week")


def first_booking_flags(t: TableSet, cfg: Config) -> DataFrame:
    return LC.first_booking_flags(t.appointments, cfg).select("appt_id", "patient_id", "first_created", "is_first")


def first_vs_returning(t: TableSet, cfg: Config) -> DataFrame:
    """Base bookings of known patients, flagged first-ever within a minute.

    The patient's first booking is looked up over all live appointments, not
    only the report range.
    """
    first = LC.first_created(t.appointments)
    b = _touched_base(t, cfg).where(F.col("patient_id").isNotNull()).join(first, "patient_id")
    b = b.select("provider_id", LC.is_first(cfg), R.lead_group(cfg).alias("lead_grp"), "typ", "outcome")
    return _count(b, "provider_id", "is_first", "lead_grp", "typ", "outcome")


def slot_competition(t: TableSet, cfg: Config) -> DataFrame:
    """Start times by how many bookings they drew, four and more together."""
    return _counted(t, cfg, "slot_competition")


def serial_reschedulers(t: TableSet, cfg: Config) -> DataFrame:
    """Patients by how often they rescheduled with a provider, four times and more together."""
    return _counted(t, cfg, "serial_reschedulers")


def successor_links(t: TableSet, cfg: Config) -> DataFrame:
    rel = LC.released(t.appointments)
    return LC.successor_links(rel, t.appointments, cfg).drop("successor_status")


def refill_flags(t: TableSet, cfg: Config) -> DataFrame:
    rel = LC.released(t.appointments)
    counts = LC.refill_counts(rel, t.appointments)
    return rel.select("id", "provider_id", "start_time").join(counts, "id").select(
        F.col("id").alias("appt_id"),
        "provider_id",
        "start_time",
        F.when(F.col("n_later") > 0, 1).otherwise(0).alias("refilled_any"),
        F.when(F.col("n_kept") > 0, 1).otherwise(0).alias("refilled_kept"),
        F.col("n_later").cast("long").alias("n_later"),
    )


def reschedule_recovery(t: TableSet, cfg: Config) -> DataFrame:
    """Rescheduled base bookings: move quality, rebooking gap, the new booking's
    outcome and whether the freed slot was taken by a later booking."""
    r = _touched_base(t, cfg).where(F.col("status") == "RESCHEDULED").select(
        "id", "provider_id", "patient_id", "start_time", "created_at", R.moved_at().alias("moved"), "typ", "channel",
        F.col("program_label").alias("program"), R.reschedule_quality(cfg).alias("quality"),
    )
    r = LC.cut_lineage(t.appointments.sparkSession, r)  # few of the bookings, and read several times below
    links = LC.successor_links(r, t.appointments, cfg).select(
        F.col("appt_id").alias("id"), "gap_days", "successor_status"
    )
    since = since_local_day("start_time", cfg.booking_start, cfg.utc_offset_minutes)
    refill = LC.refill_counts(r, t.appointments, since).select("id", "n_later")
    rows = r.join(links, "id", "left").join(refill, "id", "left")
    rows = rows.select(
        "provider_id",
        "typ",
        "channel",
        "program",
        "quality",
        R.rebook_gap("gap_days").alias("rebook_gap"),
        R.status_letter("successor_status").alias("new_outcome"),
        F.when(F.coalesce(F.col("n_later"), F.lit(0)) > 0, 1).otherwise(0).alias("slot_refilled"),
    )
    return _count(rows, "provider_id", "typ", "channel", "program", "quality", "rebook_gap", "new_outcome",
                  "slot_refilled")


def reschedule_chains(t: TableSet, cfg: Config) -> DataFrame:
    spark = t.appointments.sparkSession
    links = successor_links(t, cfg)
    ends = LC.follow_chains(spark, links)
    status = t.appointments.select(F.col("id").alias("last_id"), F.col("status").alias("last_status"))
    return ends.join(status, "last_id", "left").select("appt_id", "hops", "last_id", "last_status")
