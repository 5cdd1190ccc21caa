"""Business classifiers and predicates.

Each classifier is a first-match CASE expression; the order of the branches
is part of the rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotlens.config import Config
from slotlens.functions.timefns import boundary_diff, col, local_date, local_day_diff


def live(df_or_prefix: str = "") -> Column:
    """Row is not soft-deleted."""
    return F.col(f"{df_or_prefix}deleted_at").isNull()


def moved_at(prefix: str = "") -> Column:
    """When a booking was released: its reschedule stamp, else its last edit."""
    return F.coalesce(F.col(f"{prefix}rescheduled_at"), F.col(f"{prefix}updated_at"))


def type_group_by_code(code: str | Column) -> Column:
    """SC stays SC; every other physician code is a repeat consultation (RPT)."""
    return F.when(col(code) == "SC", "SC").otherwise("RPT")


def type_group_by_slot_type(type_id: str | Column, cfg: Config) -> Column:
    return F.when(col(type_id) == cfg.sc_type_id, "SC").otherwise("RPT")


def channel(mode: str | Column) -> Column:
    """Offline only for the exact value 'offline'; anything else, NULL too, is Online."""
    return F.when(col(mode) == "offline", "Offline").otherwise("Online")


def program_label(program: str | Column) -> Column:
    """MH for mental_health; SH otherwise, an untagged booking included."""
    return F.when(col(program) == "mental_health", "MH").otherwise("SH")


def untagged(program: str | Column) -> Column:
    return F.when(col(program).isNull(), 1).otherwise(0)


def block_channel(has_off: str | Column, has_on: str | Column) -> Column:
    return (
        F.when((col(has_off) == 1) & (col(has_on) == 1), "Both")
        .when(col(has_off) == 1, "Offline")
        .otherwise("Online")
    )


def credit_outcome() -> Column:
    """COMPLETED, or 'No Show' when edited after the start; NULL is not credited."""
    return (
        F.when(F.col("status") == "COMPLETED", "COMPLETED")
        .when(F.col("updated_at") > F.col("start_time"), "No Show")
    )


def touched_outcome() -> Column:
    """Outcome used by the daily and booking-analysis reports (c, n, r, x)."""
    s = F.col("status")
    return (
        F.when(s == "COMPLETED", "c")
        .when((s == "MISSED") | (F.col("updated_at") > F.col("start_time")), "n")
        .when(s == "RESCHEDULED", "r")
        .when(s == "CANCELLED", "x")
    )


def released_outcome() -> Column:
    """Outcome used by the risk reports: a release counts only before the start."""
    s, before = F.col("status"), moved_at() < F.col("start_time")
    return (
        F.when(s == "COMPLETED", "c")
        .when(s == "MISSED", "n")
        .when((s == "RESCHEDULED") & before, "r")
        .when((s == "CANCELLED") & before, "x")
        .otherwise("n")
    )


def late_release() -> Column:
    """1 when released before the start with fewer than 24 UTC hour boundaries to go."""
    m = moved_at()
    cond = (
        F.col("status").isin("RESCHEDULED", "CANCELLED")
        & (m < F.col("start_time"))
        & (boundary_diff("hour", m, F.col("start_time")) < 24)
    )
    return F.when(cond, 1).otherwise(0)


def lead_days(cfg: Config) -> Column:
    """Local calendar days from creation to start."""
    return local_day_diff("created_at", "start_time", cfg.utc_offset_minutes)


def lead_bucket8(cfg: Config) -> Column:
    """Booking-analysis lead buckets 0-7."""
    m = boundary_diff("minute", "created_at", "start_time")
    lead = lead_days(cfg)
    return (
        F.when(m < 0, 0)
        .when((lead == 0) & (m < 120), 1)
        .when(lead == 0, 2)
        .when(lead == 1, 3)
        .when(lead <= 3, 4)
        .when(lead <= 7, 5)
        .when(lead <= 14, 6)
        .otherwise(7)
    )


def lead_bucket7(cfg: Config) -> Column:
    """Risk lead buckets 0-6; bookings made after the start fold into 0."""
    lead = lead_days(cfg)
    return (
        F.when(lead <= 0, 0)
        .when(lead == 1, 1)
        .when(lead == 2, 2)
        .when(lead <= 4, 3)
        .when(lead <= 7, 4)
        .when(lead <= 14, 5)
        .otherwise(6)
    )


def lead_group(cfg: Config) -> Column:
    """same (0 days), near (up to 3, negatives included) or far."""
    lead = lead_days(cfg)
    return F.when(lead == 0, "same").when(lead <= 3, "near").otherwise("far")


def notice_bucket(cfg: Config) -> Column:
    """Local days of notice a move gave before the start; buckets 1-6."""
    notice = F.datediff(local_date("start_time", cfg.utc_offset_minutes), local_date(moved_at(), cfg.utc_offset_minutes))
    return (
        F.when(notice == 0, 1)
        .when(notice == 1, 2)
        .when(notice == 2, 3)
        .when(notice <= 4, 4)
        .when(notice <= 7, 5)
        .otherwise(6)
    )


def reschedule_quality(cfg: Config) -> Column:
    """bad when moved on the appointment's own local day, else good."""
    off = cfg.utc_offset_minutes
    return F.when(local_date(moved_at(), off) == local_date("start_time", off), "bad").otherwise("good")


def rebook_gap(gap_days: str | Column) -> Column:
    g = col(gap_days)
    return (
        F.when(g.isNull(), "none")
        .when(g <= 0, "same_day")
        .when(g <= 3, "d1_3")
        .when(g <= 7, "d4_7")
        .otherwise("d8plus")
    )


def status_letter(status: str | Column) -> Column:
    """Raw status as a letter: c, n, r, x; 'none' without a booking; 'o' for others."""
    s = col(status)
    return (
        F.when(s.isNull(), "none")
        .when(s == "COMPLETED", "c")
        .when(s == "MISSED", "n")
        .when(s == "RESCHEDULED", "r")
        .when(s == "CANCELLED", "x")
        .otherwise("o")
    )


def qualifying_slot(cfg: Config) -> Column:
    """A doctor slot that counts as offered capacity."""
    t = F.col("type_id")
    available_ok = (F.col("available_for_booking") == 1) & (
        ((t == cfg.sc_type_id) & (F.col("in_repeat_boundary") == 0))
        | ((t == cfg.rpt_type_id) & (F.col("in_repeat_boundary") == 1))
    )
    booked_ok = (F.col("is_booked") == 1) & (F.col("overlaps_other_booked_type") == 0)
    return (
        (F.col("is_realized") == 1)
        & (F.col("overlaps_non_bookable_block") == 0)
        & (booked_ok | available_ok)
    )


def therapy_candidate() -> Column:
    """A therapy slot that is offered or was withdrawn (shrunk)."""
    return (F.col("is_realized") == 1) & (
        (F.col("overlaps_non_bookable_block") == 1)
        | ((F.col("is_booked") == 1) & (F.col("overlaps_other_booked_type") == 0))
        | (F.col("available_for_booking") == 1)
    )
