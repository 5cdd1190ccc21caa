"""Therapist slot utilization.

Therapy blocks carry parallel slot grids (a grid per program, sometimes a
second duration), which are alternative tilings of the same clock time and
must not be added up. The plan picks the grid matching the block's program,
keeps one candidate per start, tiles each therapist's candidates greedily
into a non-overlapping sequence, and credits each appointment to the kept
slot containing its start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlens.config import Config
from slotlens.functions import rules as R
from slotlens.functions.timefns import boundary_diff, local, since_local_day
from slotlens.operators.intervals import intervals_with_points, point_in_interval
from slotlens.operators.lifecycle import cut_lineage
from slotlens.operators.ranking import keep_first
from slotlens.operators.tiling import greedy_tile
from slotlens.plans.base import THERAPIST, role_providers
from slotlens.sources.tables import TableSet


def therapy_slot_candidates(t: TableSet, cfg: Config) -> DataFrame:
    off = cfg.utc_offset_minutes
    th = cfg.therapy_type_id
    maps = t.block_type_maps.where(R.live() & (F.col("consultation_type_id") == th))
    capability = maps.groupBy(F.col("appointment_block_id").alias("block_id"), F.col("program").alias("_mprog")).agg(
        F.max(F.when(F.col("offline_location_id").isNotNull(), 1).otherwise(0)).alias("has_off"),
        F.max(F.when(F.col("online_location_id").isNotNull(), 1).otherwise(0)).alias("has_on"),
    )
    locations = maps.select(
        F.col("appointment_block_id").alias("block_id"),
        F.coalesce("offline_location_id", "online_location_id").alias("location_id"),
    ).distinct()
    slots = t.roster_slots.where(
        (F.col("type_id") == th) & since_local_day("start_time", cfg.slot_start, off) & R.therapy_candidate()
    ).select("provider_id", "block_id", "location_id", "program", "start_time", "end_time",
             F.col("overlaps_non_bookable_block").alias("shrunk"))
    slots = slots.join(locations, ["block_id", "location_id"], "left_semi")
    slots = slots.join(capability, (slots["block_id"] == capability["block_id"]) & slots["program"].eqNullSafe(capability["_mprog"]))
    slots = slots.join(role_providers(t, THERAPIST, cfg, include_deleted=True), "provider_id")
    slots = slots.select(
        "provider_id", F.col("name").alias("therapist"), "start_time", "end_time", "shrunk",
        R.block_channel("has_off", "has_on").alias("channel"),
    ).distinct()
    one = keep_first(slots, ["provider_id", "start_time"], [F.col("shrunk"), F.col("end_time").desc(), F.col("channel")])
    return one.select(
        "provider_id",
        "therapist",
        "channel",
        "shrunk",
        local("start_time", off).alias("slot_start"),
        local("end_time", off).alias("slot_end"),
        boundary_diff("minute", "start_time", "end_time").alias("duration"),
    )


def tile_candidates(candidates: DataFrame, cfg: Config) -> DataFrame:
    """Greedy sweep per therapist: by start, unshrunk first, longer first."""
    return greedy_tile(
        candidates, ["provider_id"], "slot_start", "slot_end", [F.col("shrunk"), -F.col("duration")],
        cfg.range_bin_minutes,
    )


def materialized_candidates(t: TableSet, cfg: Config) -> DataFrame:
    """The candidates written once to the checkpoint folder.

    The sweep reads its input in several branches (per-bin aggregates, the
    windows and the fold), each with its own column set, so without this the
    slot scan, map joins and de-duplication would run once per branch.
    """
    return cut_lineage(t.roster_slots.sparkSession, therapy_slot_candidates(t, cfg))


def tile_therapy_slots(t: TableSet, cfg: Config) -> DataFrame:
    return tile_candidates(materialized_candidates(t, cfg), cfg)


def therapy_creditable_appointments(t: TableSet, cfg: Config) -> DataFrame:
    off = cfg.utc_offset_minutes
    a = t.appointments.where(
        R.live()
        & (F.col("type_id") == cfg.therapy_type_id)
        & since_local_day("start_time", cfg.slot_start, off)
        & ((F.col("status") == "COMPLETED") | (F.col("updated_at") > F.col("start_time")))
    )
    a = a.join(role_providers(t, THERAPIST, cfg).select("provider_id"), "provider_id")
    return a.select(
        F.col("id").alias("appt_id"),
        "provider_id",
        local("start_time", off).alias("appt_start"),
        R.channel("mode").alias("appt_channel"),
        F.when(F.col("status") == "COMPLETED", "COMPLETED").otherwise("No Show").alias("appt_final_status"),
    )


def therapist_program(t: TableSet, cfg: Config) -> DataFrame:
    """Majority program per therapist name; untagged bookings do not vote, ties give SH."""
    a = t.appointments.where(
        R.live()
        & (F.col("type_id") == cfg.therapy_type_id)
        & since_local_day("start_time", cfg.slot_start, cfg.utc_offset_minutes)
    ).join(role_providers(t, THERAPIST, cfg, include_deleted=True), "provider_id")
    votes = a.groupBy(F.col("name").alias("therapist")).agg(
        F.count_if(F.col("program") == "mental_health").alias("mh_appts"),
        F.count_if(F.col("program") == "sexual_health").alias("sh_appts"),
    )
    return votes.withColumn("label", F.when(F.col("mh_appts") > F.col("sh_appts"), "MH").otherwise("SH"))


def credit(kept: DataFrame, creditable: DataFrame, candidates: DataFrame, cfg: Config) -> DataFrame:
    """Each creditable appointment against the slot kept of ``candidates`` that contains its start."""
    sl = kept.select("provider_id", "slot_start", "slot_end", "shrunk")
    pairs = point_in_interval(
        creditable, sl, ["provider_id"], "appt_start", "slot_start", "slot_end", cfg.range_bin_minutes, "left", candidates
    )
    result = (
        F.when(F.col("slot_start").isNull(), "unmatched").when(F.col("shrunk") == 1, "in_shrunk").otherwise("credited")
    )
    return pairs.select("appt_id", "provider_id", "slot_start", result.alias("result"), "appt_channel",
                        "appt_final_status")


def credit_therapy_appointments(t: TableSet, cfg: Config) -> DataFrame:
    candidates = materialized_candidates(t, cfg)
    return credit(tile_candidates(candidates, cfg), therapy_creditable_appointments(t, cfg), candidates, cfg)


def therapy_tiling_audit(t: TableSet, cfg: Config) -> DataFrame:
    """Per therapist: candidates, kept, dropped, available, shrunk, and appointment results."""
    cand = materialized_candidates(t, cfg)
    kept = tile_candidates(cand, cfg)
    credited = credit(kept, therapy_creditable_appointments(t, cfg), cand, cfg)
    zero = F.lit(0).cast("long")
    parts = [
        cand.select("provider_id", F.lit(1).cast("long").alias("candidates"), zero.alias("kept"), zero.alias("shrunk"),
                    zero.alias("appointments"), zero.alias("credited"), zero.alias("unmatched"), zero.alias("in_shrunk")),
        kept.select("provider_id", zero.alias("candidates"), F.lit(1).cast("long").alias("kept"),
                    F.col("shrunk").cast("long").alias("shrunk"), zero.alias("appointments"), zero.alias("credited"),
                    zero.alias("unmatched"), zero.alias("in_shrunk")),
        credited.select(
            "provider_id", zero.alias("candidates"), zero.alias("kept"), zero.alias("shrunk"),
            F.lit(1).cast("long").alias("appointments"),
            (F.col("result") == "credited").cast("long").alias("credited"),
            (F.col("result") == "unmatched").cast("long").alias("unmatched"),
            (F.col("result") == "in_shrunk").cast("long").alias("in_shrunk"),
        ),
    ]
    u = parts[0].unionByName(parts[1]).unionByName(parts[2])
    s = u.groupBy("provider_id").agg(*[F.sum(c).alias(c) for c in
                                      ["candidates", "kept", "shrunk", "appointments", "credited", "unmatched", "in_shrunk"]])
    return s.select(
        "provider_id", "candidates", "kept", (F.col("candidates") - F.col("kept")).alias("dropped"),
        (F.col("kept") - F.col("shrunk")).alias("available"), "shrunk", "appointments", "credited", "unmatched",
        "in_shrunk",
    )


def therapist_slot_utilization(
    t: TableSet, cfg: Config, candidates: DataFrame | None = None, programs: DataFrame | None = None
) -> DataFrame:
    """Per local day, therapist name and block channel: available and shrunk
    slots, and gross and net use split by the appointment's channel.

    Reports published together pass the materialized candidates and the therapist
    programs that they have already.
    """
    # Kept slots never overlap, so each appointment lies in at most one: a
    # left join from the slots gives every slot with its appointments in one
    # pass, without crediting in a second branch. Appointments in a shrunk
    # slot are not credited, so only available slots take use flags.
    candidates = materialized_candidates(t, cfg) if candidates is None else candidates
    kept = tile_candidates(candidates, cfg)
    appts = therapy_creditable_appointments(t, cfg).select(
        "provider_id", "appt_start", "appt_channel", "appt_final_status"
    )
    pairs = intervals_with_points(
        kept, appts, ["provider_id"], "appt_start", "slot_start", "slot_end", cfg.range_bin_minutes, candidates
    )
    off_ch, on_ch = F.col("appt_channel") == "Offline", F.col("appt_channel") == "Online"
    done = F.col("appt_final_status") == "COMPLETED"

    def any_of(c):
        return F.max(F.when(c, 1).otherwise(0))

    f = pairs.groupBy(*kept.columns).agg(
        any_of(off_ch).alias("g_off"), any_of(off_ch & done).alias("n_off"),
        any_of(on_ch).alias("g_on"), any_of(on_ch & done).alias("n_on"),
    )
    avail, d = F.col("shrunk") == 0, F.col("duration")

    def cnt(c):
        return F.sum(F.when(c, 1).otherwise(0)).cast("long")

    def mins(c):
        return F.sum(F.when(c, d).otherwise(0)).cast("long")

    flag = {k: avail & (F.coalesce(F.col(k), F.lit(0)) == 1) for k in ["g_off", "n_off", "g_on", "n_on"]}
    agg = f.groupBy(F.col("slot_start").cast("date").alias("dt"), "therapist", "channel").agg(
        cnt(avail).alias("slots"), mins(avail).alias("mins"),
        cnt(flag["g_off"]).alias("g_off_slots"), mins(flag["g_off"]).alias("g_off_min"),
        cnt(flag["n_off"]).alias("n_off_slots"), mins(flag["n_off"]).alias("n_off_min"),
        cnt(flag["g_on"]).alias("g_on_slots"), mins(flag["g_on"]).alias("g_on_min"),
        cnt(flag["n_on"]).alias("n_on_slots"), mins(flag["n_on"]).alias("n_on_min"),
        cnt(~avail).alias("sh_slots"), mins(~avail).alias("sh_min"),
    )
    programs = therapist_program(t, cfg) if programs is None else programs
    labels = programs.select(F.col("therapist").alias("_t"), "label")
    out = agg.join(labels, agg["therapist"].eqNullSafe(labels["_t"]), "left")
    return out.select(
        "dt", "therapist", F.coalesce("label", F.lit("SH")).alias("program"), "channel", "slots", "mins",
        "g_off_slots", "g_off_min", "n_off_slots", "n_off_min", "g_on_slots", "g_on_min", "n_on_slots", "n_on_min",
        "sh_slots", "sh_min",
    )
