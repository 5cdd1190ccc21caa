"""Source rows that silently distort the reports: found, counted and set aside.

Every row counts, deleted ones too. A fault is one of

- ``bad_interval``: ends at or before its start;
- ``repeated``: a further copy of a row equal in all columns;
- ``orphan``: names a provider, block, type or location that does not exist;
- ``miscased``: a final status or the offline mode in other letter case, which no filter matches;
- ``dead_block``, ``outside_block``: a slot of a deleted block, or one that reaches beyond its block;
- ``wrong_shrunk``: a slot whose shrunk flag disagrees with the non-bookable blocks it overlaps.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlens.config import Config
from slotlens.functions import rules as R
from slotlens.operators.dimensions import sized
from slotlens.operators.intervals import overlap_pairs
from slotlens.sources.tables import TableSet

WITH_INTERVALS = ("appointment_blocks", "roster_slots", "appointments", "preferred_windows")
# These have no id, so equal rows are copies.
WITHOUT_ID = ("block_type_maps", "roster_slots", "type_configs", "preferred_windows")
REFERENCES = {
    "provider_id": "providers",
    "block_id": "appointment_blocks",
    "appointment_block_id": "appointment_blocks",
    "type_id": "consult_types",
    "consultation_type_id": "consult_types",
    "location_id": "locations",
    "offline_location_id": "locations",
    "online_location_id": "locations",
}
SLOT_GROUP = ["_block", "_provider"]
AUDITED = ("appointment_blocks", "block_type_maps", "roster_slots", "appointments", "type_configs", "preferred_windows")


def _miscased(cfg: Config) -> Column:
    status, mode = F.col("status"), F.col("mode")
    final = F.upper(status).isin(*cfg.final_statuses) & ~status.isin(*cfg.final_statuses)
    offline = (F.lower(mode) == "offline") & (mode != "offline")
    return F.coalesce(final, F.lit(False)) | F.coalesce(offline, F.lit(False))


def _by_block(slots: DataFrame) -> DataFrame:
    """Add the block and provider under which slots meet; those without one share a number."""
    return slots.withColumns({"_block": F.coalesce("block_id", F.lit(-1)), "_provider": F.coalesce("provider_id", F.lit(-1))})


def _slot_groups(t: TableSet, cfg: Config) -> DataFrame:
    """Per block and provider of any slots: the block's existence, deletion and span, and the
    provider's live non-bookable blocks (_closed) that overlap the time from the first slot to the last."""
    start, end = F.col("start_time"), F.col("end_time")
    groups = _by_block(t.roster_slots).groupBy(*SLOT_GROUP).agg(
        F.min(F.least(start, end)).alias("_first"), F.max(F.greatest(start, end)).alias("_last")
    )
    blocks = t.appointment_blocks.select(
        F.col("id").alias("_block"), F.lit(True).alias("_has_block_id"), F.col("deleted_at").isNotNull().alias("_dead"),
        start.alias("_from"), end.alias("_to"),
    )
    closed = t.appointment_blocks.where(R.live() & (F.col("is_bookable") == 0)).select(
        F.col("provider_id").alias("_provider"), start.alias("_bs"), end.alias("_be")
    ).distinct()
    pairs = overlap_pairs(groups, closed, ["_provider"], "_first", "_last", "_bs", "_be", cfg.range_bin_minutes)
    pairs = pairs.groupBy(*SLOT_GROUP).agg(F.collect_list(F.struct("_bs", "_be")).alias("_closed"))
    return groups.select(*SLOT_GROUP).join(blocks, "_block", "left").join(pairs, SLOT_GROUP, "left")


def _faulty(t: TableSet, name: str, cfg: Config) -> DataFrame:
    """table_name, fault, rows (faulty copies) and the record as JSON, for one table."""
    columns = t[name].columns
    if name == "roster_slots":
        # Dealt by block and provider, slots are counted and meet their block without being sent again.
        rows = _by_block(t[name]).repartition(*SLOT_GROUP).groupBy(*columns, *SLOT_GROUP).agg(F.count(F.lit(1)).alias("_copies"))
        rows = rows.join(_slot_groups(t, cfg), SLOT_GROUP, "left")
    elif name in WITHOUT_ID:
        rows = t[name].groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    else:
        rows = t[name].withColumn("_copies", F.lit(1).cast("long"))

    references = [c for c in columns if c in REFERENCES]
    for c in references:
        if f"_has_{c}" not in rows.columns:
            target = REFERENCES[c]
            ids = t[target].select(F.col("id").alias(c), F.lit(True).alias(f"_has_{c}"))
            rows = rows.join(sized(t, target, ids, cfg), c, "left")
    faults = {"orphan": reduce(Column.__or__, [F.col(c).isNotNull() & F.col(f"_has_{c}").isNull() for c in references])}
    if name in WITH_INTERVALS:
        faults["bad_interval"] = F.col("end_time") <= F.col("start_time")
    if name == "appointments":
        faults["miscased"] = _miscased(cfg)
    if name == "roster_slots":
        named, start, end = F.col("block_id").isNotNull(), F.col("start_time"), F.col("end_time")
        faults["dead_block"] = named & F.col("_dead")
        faults["outside_block"] = named & ((start < F.col("_from")) | (end > F.col("_to")))
        flagged = F.col("overlaps_non_bookable_block") == 1
        shrunk = F.exists("_closed", lambda b: (b["_bs"] < end) & (b["_be"] > start))
        faults["wrong_shrunk"] = flagged != F.coalesce(F.col("provider_id").isNotNull() & shrunk, F.lit(False))

    found = [F.struct(F.lit(fault).alias("fault"), F.when(bad, F.col("_copies")).otherwise(0).alias("rows"))
             for fault, bad in faults.items()]
    found.append(F.struct(F.lit("repeated").alias("fault"), (F.col("_copies") - 1).alias("rows")))
    record = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    out = rows.select(F.inline(F.filter(F.array(*found), lambda f: f["rows"] > 0)), *columns)
    return out.select(F.lit(name).alias("table_name"), "fault", "rows", record.alias("record"))


def faulty_rows(t: TableSet, cfg: Config) -> DataFrame:
    """Every faulty record once per fault, with the number of its copies that have the fault."""
    return reduce(DataFrame.unionByName, [_faulty(t, name, cfg) for name in AUDITED])


def fault_counts(faulty: DataFrame) -> DataFrame:
    """Faulty rows per table and fault."""
    return faulty.groupBy("table_name", "fault").agg(F.sum("rows").alias("rows"))
