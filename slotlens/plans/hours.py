"""Hours-based utilization inputs: bookable roster minutes, configured slot
lengths, shrinkage from non-bookable blocks, channel capability and the
physician capacity profiles by hour and weekday."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlens.config import Config
from slotlens.functions import rules as R
from slotlens.functions.timefns import boundary_diff, local, local_date, local_dow, since_local_day
from slotlens.operators.intervals import capped_overlap, split_by_hour
from slotlens.plans.base import PHYSICIAN, THERAPIST, role_providers, types_with_codes
from slotlens.sources.tables import TableSet


def open_blocks(t: TableSet, cfg: Config, role: str) -> DataFrame:
    """Live bookable blocks of live providers with the role, from the hours range start."""
    b = t.appointment_blocks.where(
        R.live() & (F.col("is_bookable") == 1) & since_local_day("start_time", cfg.hours_start, cfg.utc_offset_minutes)
    )
    return b.join(role_providers(t, role, cfg), "provider_id")


def block_minutes(t: TableSet, cfg: Config, role: str) -> DataFrame:
    b = open_blocks(t, cfg, role)
    return b.groupBy("provider_id", "name", local_date("start_time", cfg.utc_offset_minutes).alias("dt")).agg(
        F.sum(boundary_diff("minute", "start_time", "end_time")).alias("mins")
    )


def doctor_block_minutes(t: TableSet, cfg: Config) -> DataFrame:
    return block_minutes(t, cfg, PHYSICIAN)


def therapist_block_minutes(t: TableSet, cfg: Config) -> DataFrame:
    return block_minutes(t, cfg, THERAPIST)


def _configs(t: TableSet, cfg: Config, role: str, codes: tuple[str, ...]) -> DataFrame:
    c = t.type_configs.where(R.live()).join(types_with_codes(t, codes, cfg), "type_id")
    return c.join(role_providers(t, role, cfg).select("provider_id"), "provider_id")


def doctor_slot_durations(t: TableSet, cfg: Config) -> DataFrame:
    c = _configs(t, cfg, PHYSICIAN, cfg.physician_codes)
    return c.groupBy("provider_id", "code", F.coalesce("program", F.lit("any")).alias("program")).agg(
        F.max("duration_mins").alias("mins")
    )


def therapist_slot_durations(t: TableSet, cfg: Config) -> DataFrame:
    c = _configs(t, cfg, THERAPIST, cfg.therapy_codes).where(F.col("duration_mins") > 0)
    return c.groupBy("provider_id", F.coalesce("program", F.lit("any")).alias("program")).agg(
        F.max("duration_mins").alias("mins")
    )


def shrinkage(t: TableSet, cfg: Config, role: str) -> DataFrame:
    """Minutes withdrawn from bookable blocks by non-bookable ones, per local day.

    Both sides are de-duplicated on (provider, start, end). Blockers are
    ranged on their end, so a blocker that began before the range still counts.
    """
    off = cfg.utc_offset_minutes
    keys = ["provider_id", "start_time", "end_time"]
    blocks = open_blocks(t, cfg, role).select(*keys).distinct()
    blockers = (
        t.appointment_blocks.where(
            R.live() & (F.col("is_bookable") == 0) & since_local_day("end_time", cfg.hours_start, off)
        )
        .select(*keys)
        .distinct()
    )
    capped = capped_overlap(blocks, blockers, ["provider_id"], cfg.range_bin_minutes)
    return capped.groupBy("provider_id", local_date("start_time", off).alias("dt")).agg(F.sum("mins").alias("mins"))


def doctor_shrinkage(t: TableSet, cfg: Config) -> DataFrame:
    return shrinkage(t, cfg, PHYSICIAN)


def therapist_shrinkage(t: TableSet, cfg: Config) -> DataFrame:
    return shrinkage(t, cfg, THERAPIST)


def _capability(t: TableSet, cfg: Config, role: str, codes: tuple[str, ...]) -> DataFrame:
    maps = t.block_type_maps.where(R.live()).join(
        types_with_codes(t, codes, cfg).withColumnRenamed("type_id", "consultation_type_id"), "consultation_type_id"
    )
    blocks = open_blocks(t, cfg, role).select(
        F.col("id").alias("appointment_block_id"), "provider_id",
        local_date("start_time", cfg.utc_offset_minutes).alias("dt"),
    )
    return blocks.join(maps, "appointment_block_id")


def _flags():
    return (
        F.max(F.when(F.col("offline_location_id").isNotNull(), 1).otherwise(0)).alias("has_off"),
        F.max(F.when(F.col("online_location_id").isNotNull(), 1).otherwise(0)).alias("has_on"),
    )


def doctor_channel_capability(t: TableSet, cfg: Config) -> DataFrame:
    j = _capability(t, cfg, PHYSICIAN, cfg.physician_codes)
    return j.groupBy("provider_id", "dt", R.type_group_by_code("code").alias("typ")).agg(*_flags())


def therapist_channel_capability(t: TableSet, cfg: Config) -> DataFrame:
    j = _capability(t, cfg, THERAPIST, cfg.therapy_codes)
    return j.groupBy("provider_id", "dt").agg(*_flags())


def _booking_blocks(t: TableSet, cfg: Config) -> DataFrame:
    b = t.appointment_blocks.where(
        R.live() & (F.col("is_bookable") == 1) & since_local_day("start_time", cfg.booking_start, cfg.utc_offset_minutes)
    )
    return b.join(role_providers(t, PHYSICIAN, cfg).select("provider_id"), "provider_id")


def capacity_by_hour(t: TableSet, cfg: Config) -> DataFrame:
    """Bookable minutes per local hour of the block's start date; time past
    the local midnight ending that date is not counted."""
    off = cfg.utc_offset_minutes
    b = _booking_blocks(t, cfg).select("provider_id", local("start_time", off).alias("ls"), local("end_time", off).alias("le"))
    parts = split_by_hour(b, "ls", "le", "minutes")
    return (
        parts.groupBy("provider_id", "hr").agg(F.sum("part").alias("mins")).where(F.col("mins") > 0)
    )


def capacity_by_weekday(t: TableSet, cfg: Config) -> DataFrame:
    b = _booking_blocks(t, cfg)
    return b.groupBy("provider_id", local_dow("start_time", cfg.utc_offset_minutes).alias("dow")).agg(
        F.sum(boundary_diff("minute", "start_time", "end_time")).alias("mins")
    )
