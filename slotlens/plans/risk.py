"""Overbooking risk: how bookings end by lead bucket, with late releases,
refills and reschedule notice. Outcomes use the *released* rule (a release
counts only when it happened before the start)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlens.config import Config
from slotlens.functions import rules as R
from slotlens.functions.timefns import epoch_micros, floor_div, local_dow, local_hour, since_local_day
from slotlens.operators import lifecycle as LC
from slotlens.operators.counting import count_all, count_by
from slotlens.plans.base import PHYSICIAN, THERAPIST, booking_base
from slotlens.sources.tables import TableSet


def risk_base(t: TableSet, cfg: Config, role: str = PHYSICIAN) -> DataFrame:
    b = booking_base(t, cfg, role, cfg.risk_start)
    return b.select(
        "*",
        R.lead_bucket7(cfg).alias("bucket"),
        R.released_outcome().alias("outcome"),
        R.late_release().alias("late"),
        R.moved_at().alias("moved"),
    )


# What the plain counts over the risk base are grouped by. Therapy has one type group, so its reports leave it out.
COUNTED_BY = {
    "risk_cohorts": ("provider_id", "name", "typ", "channel", "program", "bucket", "outcome", "late"),
    "risk_by_weekday": ("provider_id", "dow", "outcome"),
    "risk_by_hour": ("provider_id", "hr", "outcome"),
    "reschedule_matrix": ("provider_id", "typ", "channel", "program", "bucket", "notice_bucket"),
}
THERAPY_COUNTED_BY = {
    "therapy_risk_cohorts": ("provider_id", "name", "channel", "program", "bucket", "outcome", "late"),
    "therapy_reschedule_matrix": ("provider_id", "channel", "program", "bucket", "notice_bucket"),
}


def _counted_columns(t: TableSet, cfg: Config, role: str) -> DataFrame:
    """The risk base with every column that its counts are grouped by."""
    return risk_base(t, cfg, role).select(
        "provider_id", "name", "typ", "channel", F.col("program_label").alias("program"), "bucket", "outcome", "late",
        local_dow("start_time", cfg.utc_offset_minutes).alias("dow"),
        local_hour("start_time", cfg.utc_offset_minutes).alias("hr"),
        # Only reschedules made before the start gave notice.
        F.when(F.col("outcome") == "r", R.notice_bucket(cfg)).alias("notice_bucket"),
    )


def _finished(counts: DataFrame) -> DataFrame:
    if "notice_bucket" not in counts.columns:
        return counts
    return counts.where(F.col("notice_bucket").isNotNull()).withColumnRenamed("bucket", "book_bucket")


def counted_together(t: TableSet, cfg: Config, role: str = PHYSICIAN) -> dict[str, DataFrame]:
    """All reports of the role's counts from one pass over the bookings."""
    groupings = COUNTED_BY if role == PHYSICIAN else THERAPY_COUNTED_BY
    return {name: _finished(counts) for name, counts in count_all(_counted_columns(t, cfg, role), groupings).items()}


def _counted(t: TableSet, cfg: Config, name: str) -> DataFrame:
    role = PHYSICIAN if name in COUNTED_BY else THERAPIST
    return _finished(count_by(_counted_columns(t, cfg, role), (COUNTED_BY | THERAPY_COUNTED_BY)[name]))


def risk_cohorts(t: TableSet, cfg: Config) -> DataFrame:
    """Physician bookings by lead bucket, outcome and late release."""
    return _counted(t, cfg, "risk_cohorts")


def therapy_risk_cohorts(t: TableSet, cfg: Config) -> DataFrame:
    """Therapy bookings by lead bucket, outcome and late release."""
    return _counted(t, cfg, "therapy_risk_cohorts")


def risk_by_weekday(t: TableSet, cfg: Config) -> DataFrame:
    """Physician bookings by local weekday of their start; 0 is Sunday."""
    return _counted(t, cfg, "risk_by_weekday")


def risk_by_hour(t: TableSet, cfg: Config) -> DataFrame:
    """Physician bookings by local hour of their start."""
    return _counted(t, cfg, "risk_by_hour")


def reschedule_matrix(t: TableSet, cfg: Config) -> DataFrame:
    """Physician reschedules made before the start, by booking lead bucket and notice bucket."""
    return _counted(t, cfg, "reschedule_matrix")


def therapy_reschedule_matrix(t: TableSet, cfg: Config) -> DataFrame:
    """Therapy reschedules made before the start, by booking lead bucket and notice bucket."""
    return _counted(t, cfg, "therapy_reschedule_matrix")


def release_refill(t: TableSet, cfg: Config) -> DataFrame:
    """Released bookings per cohort, and how many of their exact slots were
    later booked (and attended or missed) by another appointment."""
    rel = risk_base(t, cfg).where(F.col("status").isin(*LC.RELEASED)).select(
        "id", "provider_id", "start_time", "created_at", "moved", "typ", "channel", "program_label", "bucket"
    )
    rel = LC.cut_lineage(t.appointments.sparkSession, rel)  # few of the bookings, and read several times below
    since = since_local_day("start_time", cfg.risk_start, cfg.utc_offset_minutes)
    counts = LC.refill_counts(rel, t.appointments, since).select("id", "n_kept")
    rows = rel.join(counts, "id", "left").select(
        "provider_id", "typ", "channel", F.col("program_label").alias("program"), "bucket",
        F.when(F.coalesce(F.col("n_kept"), F.lit(0)) > 0, 1).otherwise(0).alias("_refilled"),
    )
    return rows.groupBy("provider_id", "typ", "channel", "program", "bucket").agg(
        F.count(F.lit(1)).alias("released"), F.sum("_refilled").cast("long").alias("refilled")
    )


def refill_lag(t: TableSet, cfg: Config) -> DataFrame:
    """Refilled physician releases by how soon after the release the slot was rebooked.

    Released bookings are those of release_refill (90 days, rescheduled or
    cancelled). The refill is the earliest other live booking on the same
    provider and exact start, attended or missed, created strictly after the
    release. lag_mins is the whole minutes from the release to its creation;
    lag_bucket is lt_1h, h1_6, h6_24, d1_3 or d3plus. Rows per provider_id,
    typ, lead bucket and lag_bucket with n and the summed lag_mins, so
    averages can be taken at any grain.
    """
    rel = risk_base(t, cfg).where(F.col("status").isin(*LC.RELEASED)).select(
        "id", "provider_id", "start_time", "typ", "bucket", "moved"
    )
    since = since_local_day("start_time", cfg.risk_start, cfg.utc_offset_minutes)
    first = LC.next_kept(rel, t.appointments.where(since)).where(F.col("_first").isNotNull())
    lag = floor_div(epoch_micros("_first") - epoch_micros("moved"), 60_000_000)
    bucket = (
        F.when(F.col("lag_mins") < 60, "lt_1h")
        .when(F.col("lag_mins") < 6 * 60, "h1_6")
        .when(F.col("lag_mins") < 24 * 60, "h6_24")
        .when(F.col("lag_mins") < 72 * 60, "d1_3")
        .otherwise("d3plus")
    )
    rows = first.select("provider_id", "typ", "bucket", lag.alias("lag_mins")).withColumn("lag_bucket", bucket)
    return rows.groupBy("provider_id", "typ", "bucket", "lag_bucket").agg(
        F.count(F.lit(1)).alias("n"), F.sum("lag_mins").cast("long").alias("lag_mins")
    )
