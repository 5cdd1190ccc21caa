"""Doctor slot utilization: qualifying screening (SC) and repeat (RPT) slots
offered per day, clinic and doctor, and how many were used, by slot channel.

Plan: qualifying slots are mapped to their block's locations (one shuffle on
block), then de-duplicated per (provider, type, start) with two windows that
share one shuffle. Slots are left-joined to the appointments that they contain
by time bins, and a window per appointment picks the slot that it is credited to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotlens.config import Config
from slotlens.functions import rules as R
from slotlens.functions.timefns import boundary_diff, epoch_micros, local_date, since_local_day
from slotlens.operators.dimensions import sized
from slotlens.operators.intervals import intervals_with_points, point_in_interval
from slotlens.operators.ranking import best_per_key, keep_first
from slotlens.sources.tables import TableSet

# Consultation type names (not codes) that the doctor report matches appointments on.
SC_NAME = "Screening Call"
DOCTOR_TYPE_NAMES = ("Screening Call", "Follow Up", "Report Reading", "Patient Queries")

MEASURES = [
    "sc_slots", "sc_min", "sc_off_gross_slots", "sc_off_gross_min", "sc_off_net_slots", "sc_off_net_min",
    "sc_on_gross_slots", "sc_on_gross_min", "sc_on_net_slots", "sc_on_net_min",
    "fu_slots", "fu_min", "fu_gross_slots", "fu_gross_min", "fu_net_slots", "fu_net_min",
]


def map_locations(t: TableSet) -> DataFrame:
    """Distinct (block, resolved location, channel) of live map rows.

    A dual-location row resolves to its offline location and is Offline.
    """
    m = t.block_type_maps.where(R.live())
    return m.select(
        F.col("appointment_block_id").alias("block_id"),
        F.coalesce("offline_location_id", "online_location_id").alias("location_id"),
        R.channel(F.when(F.col("offline_location_id").isNotNull(), "offline")).alias("channel"),
    ).distinct()


def doctor_slots(t: TableSet, cfg: Config) -> DataFrame:
    """One qualifying, mapped doctor slot per provider, type group and start.

    A slot at the generic location is dropped when a qualifying slot with the
    same provider, type and start exists elsewhere, whether or not that twin
    is mapped. Among the rest: Offline first, earliest end, smallest location.
    Columns: provider_id, typ, location_id, start_time, end_time, channel.
    """
    off = cfg.utc_offset_minutes
    s = t.roster_slots.where(
        F.col("type_id").isin(cfg.sc_type_id, cfg.rpt_type_id)
        & since_local_day("start_time", cfg.slot_start, off)
        & R.qualifying_slot(cfg)
    ).select("provider_id", "block_id", "type_id", "location_id", "start_time", "end_time")
    mapped = s.join(map_locations(t), ["block_id", "location_id"], "left")
    twin = Window.partitionBy("provider_id", "type_id", "start_time")
    elsewhere = F.max(F.when(F.col("location_id") != cfg.generic_location_id, 1).otherwise(0)).over(twin)
    mapped = mapped.withColumn("_elsewhere", elsewhere)
    kept = mapped.where(
        F.col("channel").isNotNull()
        & ((F.col("location_id") != cfg.generic_location_id) | (F.col("_elsewhere") == 0))
    )
    one = keep_first(
        kept,
        ["provider_id", "type_id", "start_time"],
        [F.when(F.col("channel") == "Offline", 0).otherwise(1), F.col("end_time"), F.col("location_id")],
    )
    return one.select(
        "provider_id",
        R.type_group_by_slot_type("type_id", cfg).alias("typ"),
        "location_id",
        "start_time",
        "end_time",
        "channel",
    )


def doctor_appointments(t: TableSet, cfg: Config) -> DataFrame:
    """Creditable doctor appointments of any date: live, of a live provider, location and type.

    Columns: appt_id, provider_id, typ, credit, start_time.
    """
    a = t.appointments.where(R.live())
    a = a.withColumn("credit", R.credit_outcome()).where(F.col("credit").isNotNull())
    prov = sized(t, "providers", t.providers.where(R.live()).select(F.col("id").alias("provider_id")), cfg)
    locs = sized(t, "locations", t.locations.where(R.live()).select(F.col("id").alias("location_id")), cfg)
    types = t.consult_types.where(R.live() & F.col("name").isin(*DOCTOR_TYPE_NAMES)).select(
        F.col("id").alias("type_id"), F.when(F.col("name") == SC_NAME, "SC").otherwise("RPT").alias("typ")
    )
    a = a.join(prov, "provider_id").join(locs, "location_id").join(sized(t, "consult_types", types, cfg), "type_id")
    return a.select(F.col("id").alias("appt_id"), "provider_id", "typ", "credit", "start_time")


def _slot_lengths(t: TableSet, cfg: Config) -> DataFrame:
    """Start and end of all slots of the range, straight from the table."""
    slots = t.roster_slots.where(since_local_day("start_time", cfg.slot_start, cfg.utc_offset_minutes))
    return slots.select(F.col("start_time").alias("slot_start"), F.col("end_time").alias("slot_end"))


def attribute(t: TableSet, cfg: Config, slots: DataFrame | None = None, keep_unmatched: bool = False) -> DataFrame:
    """Each creditable appointment and the one slot it is credited to.

    Among the provider's slots of the same type group containing the start:
    latest slot start, then Offline, then earlier end.
    """
    slots = doctor_slots(t, cfg) if slots is None else slots
    appts = doctor_appointments(t, cfg)
    sl = slots.select(
        "provider_id", "typ", F.col("start_time").alias("slot_start"), F.col("end_time").alias("slot_end"), "channel"
    )
    pairs = point_in_interval(
        appts, sl, ["provider_id", "typ"], "start_time", "slot_start", "slot_end", cfg.range_bin_minutes,
        "left" if keep_unmatched else "inner", _slot_lengths(t, cfg),
    )
    rank = [
        -epoch_micros("slot_start"),
        F.when(F.col("channel") == "Offline", 0).otherwise(1),
        F.col("slot_end"),
    ]
    return best_per_key(pairs, ["appt_id", "provider_id", "typ", "credit"], rank, ["slot_start", "slot_end", "channel"])


def appointment_slot_attribution(t: TableSet, cfg: Config) -> DataFrame:
    return attribute(t, cfg, keep_unmatched=True).select(
        "appt_id", "provider_id", "typ", "credit", "slot_start", "slot_end", "channel"
    )


def slot_use(t: TableSet, cfg: Config) -> DataFrame:
    """Each surviving slot with its use flags, in one pass over the slots.

    Slots are left-joined to the creditable appointments they contain; a
    window per appointment marks its winning slot (latest start, then
    Offline, then earlier end); the slot then counts as gross when it won
    any appointment and net when it won a completed one. Rows without an
    appointment get a window key of their own slot, so empty slots never
    gather in one window partition.
    """
    slots = doctor_slots(t, cfg).select(
        "provider_id", "typ", "location_id", F.col("start_time").alias("slot_start"),
        F.col("end_time").alias("slot_end"), "channel",
    )
    # No slot starts before the range, so no earlier appointment can lie in one.
    appts = doctor_appointments(t, cfg).where(since_local_day("start_time", cfg.slot_start, cfg.utc_offset_minutes))
    appts = appts.select("appt_id", "provider_id", "typ", "credit", F.col("start_time").alias("appt_start"))
    pairs = intervals_with_points(
        slots, appts, ["provider_id", "typ"], "appt_start", "slot_start", "slot_end", cfg.range_bin_minutes,
        _slot_lengths(t, cfg),
    )
    matched = F.col("appt_id").isNotNull()
    own = F.when(~matched, F.xxhash64("provider_id", "typ", "slot_start"))
    w = Window.partitionBy("appt_id", own).orderBy(
        F.col("slot_start").desc(), F.when(F.col("channel") == "Offline", 0).otherwise(1), F.col("slot_end")
    )
    won = matched & (F.row_number().over(w) == 1)
    flagged = pairs.withColumn("_won", won)
    return flagged.groupBy("provider_id", "typ", "location_id", "slot_start", "slot_end", "channel").agg(
        F.max(F.when(F.col("_won"), 1).otherwise(0)).alias("gross"),
        F.max(F.when(F.col("_won") & (F.col("credit") == "COMPLETED"), 1).otherwise(0)).alias("net"),
    )


def slot_facts(t: TableSet, cfg: Config) -> DataFrame:
    """One row per surviving slot with its local date, place, doctor, length and use flags."""
    off = cfg.utc_offset_minutes
    f = slot_use(t, cfg)
    locs = sized(t, "locations", t.locations.select(F.col("id").alias("location_id"), "city", "locality"), cfg)
    names = sized(t, "providers", t.providers.select(F.col("id").alias("provider_id"), F.col("name").alias("doctor_name")), cfg)
    f = f.join(locs, "location_id", "left").join(names, "provider_id", "left")
    return f.select(
        local_date("slot_start", off).alias("dt"),
        "city",
        "locality",
        "provider_id",
        "doctor_name",
        "typ",
        "channel",
        boundary_diff("minute", "slot_start", "slot_end").alias("dur"),
        "gross",
        "net",
    )


def _measures():
    sc, rpt = F.col("typ") == "SC", F.col("typ") == "RPT"
    offl, onl = F.col("channel") == "Offline", F.col("channel") == "Online"
    g, n, d = F.col("gross") == 1, F.col("net") == 1, F.col("dur")

    def cnt(c):
        return F.sum(F.when(c, 1).otherwise(0)).cast("long")

    def mins(c):
        return F.sum(F.when(c, d).otherwise(0)).cast("long")

    specs = {
        "sc": sc, "sc_off_gross": sc & offl & g, "sc_off_net": sc & offl & n,
        "sc_on_gross": sc & onl & g, "sc_on_net": sc & onl & n,
        "fu": rpt, "fu_gross": rpt & g, "fu_net": rpt & n,
    }
    out = []
    for name in ["sc", "sc_off_gross", "sc_off_net", "sc_on_gross", "sc_on_net", "fu", "fu_gross", "fu_net"]:
        out += [cnt(specs[name]).alias(f"{name}_slots"), mins(specs[name]).alias(f"{name}_min")]
    return out


def doctor_slot_utilization(t: TableSet, cfg: Config) -> DataFrame:
    """Per local day, city, locality and doctor name (namesakes merge)."""
    return slot_facts(t, cfg).groupBy("dt", "city", "locality", "doctor_name").agg(*_measures()).select(
        "dt", "city", "locality", "doctor_name", *MEASURES
    )


def doctor_slot_utilization_by_id(t: TableSet, cfg: Config) -> DataFrame:
    """As doctor_slot_utilization, but one row per provider id so namesakes stay apart."""
    return slot_facts(t, cfg).groupBy("dt", "city", "locality", "provider_id", "doctor_name").agg(*_measures()).select(
        "dt", "city", "locality", "provider_id", "doctor_name", *MEASURES
    )


def doctor_weekly_utilization(t: TableSet, cfg: Config) -> DataFrame:
    """Doctor slot use per provider id, local week (Monday) and type group.

    The slots and attribution of doctor_slot_utilization, rolled up for trend
    lines: slots and their minutes, slots used (gross: an attended or no-show
    booking; net: an attended one), and the gross and net shares of slots.
    """
    f = slot_facts(t, cfg).withColumn("wk", F.trunc("dt", "week"))
    agg = f.groupBy("provider_id", "wk", "typ").agg(
        F.count(F.lit(1)).alias("slots"),
        F.sum("dur").cast("long").alias("mins"),
        F.sum("gross").cast("long").alias("gross_slots"),
        F.sum("net").cast("long").alias("net_slots"),
    )
    return agg.select(
        "*",
        (F.col("gross_slots") / F.col("slots")).alias("gross_rate"),
        (F.col("net_slots") / F.col("slots")).alias("net_rate"),
    )
