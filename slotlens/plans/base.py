"""Shared report inputs: the booking base and the live role filters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlens.config import Config
from slotlens.functions import rules as R
from slotlens.functions.timefns import since_local_day
from slotlens.operators.dimensions import sized
from slotlens.sources.tables import TableSet

PHYSICIAN, THERAPIST = "is_physician", "is_therapist"


def role_providers(t: TableSet, role: str, cfg: Config, include_deleted: bool = False) -> DataFrame:
    """Providers with the role flag set (live ones unless asked otherwise), as provider_id, name."""
    p = t.providers.where(F.col(role) == 1)
    if not include_deleted:
        p = p.where(R.live())
    return sized(t, "providers", p.select(F.col("id").alias("provider_id"), "name"), cfg)


def types_with_codes(t: TableSet, codes: tuple[str, ...], cfg: Config) -> DataFrame:
    """Type ids whose code is listed, as type_id, code. A type row's own deletion is ignored."""
    ty = t.consult_types.where(F.col("code").isin(*codes)).select(F.col("id").alias("type_id"), "code")
    return sized(t, "consult_types", ty, cfg)


def booking_base(t: TableSet, cfg: Config, role: str, since: dt.date) -> DataFrame:
    """Live final-status bookings of live providers with the role, from local day ``since``.

    Physicians take codes SC, FU, RR and PQ; therapists take TH. Adds typ,
    channel, program and name. The date filter has no upper bound.
    """
    codes = cfg.physician_codes if role == PHYSICIAN else cfg.therapy_codes
    appts = t.appointments.where(
        R.live()
        & F.col("status").isin(*cfg.final_statuses)
        & since_local_day("start_time", since, cfg.utc_offset_minutes)
    )
    base = appts.join(types_with_codes(t, codes, cfg), "type_id").join(role_providers(t, role, cfg), "provider_id")
    return base.select(
        *appts.columns,
        "name",
        "code",
        R.type_group_by_code("code").alias("typ"),
        R.channel("mode").alias("channel"),
        R.program_label("program").alias("program_label"),
    )


def restrict_to(df: DataFrame, anchor: DataFrame) -> DataFrame:
    """Keep rows whose provider_id appears in the anchor report."""
    return df.join(anchor.select("provider_id").distinct(), "provider_id", "left_semi")
