"""Published bundles: related reports written together as one snapshot.

A bundle is computed from one TableSet (one input version: the file listing
is fixed when the tables are opened) and one Config. Reports other than the
anchor keep only providers present in the anchor. Bundles that are read by
position encode providers with a dense dictionary written alongside.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotlens.config import Config
from slotlens.functions.timefns import clock_text
from slotlens.operators.lifecycle import cut_lineage
from slotlens.plans import audit, booking, drilldown, hours, risk, slots, therapy
from slotlens.plans.base import THERAPIST, restrict_to
from slotlens.sources.snapshot import publish_if_changed, read_manifest, read_report, snapshot_diff, write_snapshot
from slotlens.sources.tables import TableSet, table_counts

POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def dense_index(df: DataFrame, key: str) -> DataFrame:
    """Number the distinct ``key`` values 0, 1, 2 ... in ascending order.

    Distributed: keys are range-partitioned and sorted, each row takes its
    position within its partition, and partition offsets come from a prefix
    sum over the per-partition counts (one row per partition). The numbered
    keys are materialised once so both uses see the same numbering.
    """
    spark = df.sparkSession
    ordered = df.select(key).distinct().repartitionByRange(key).sortWithinPartitions(key)
    ids = ordered.withColumn("_mid", F.monotonically_increasing_id()).select(
        key,
        F.shiftright("_mid", POSITION_BITS).alias("_part"),
        F.col("_mid").bitwiseAND((1 << POSITION_BITS) - 1).alias("_pos"),
    )
    ids = cut_lineage(spark, ids)
    counts = ids.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return ids.join(F.broadcast(offsets), "_part").select(key, (F.col("_off") + F.col("_pos")).cast("int").alias("idx"))


# The reports that the dashboard loads as files, each with its order.
DASHBOARD_ORDER = {
    "doctor_slot_utilization": ("dt", "city", "locality", "doctor_name"),
    "therapist_slot_utilization": ("dt", "therapist", "channel"),
    "day_preferred_windows": ("provider_id", "win_start"),
}


def json_line(df: DataFrame) -> Column:
    """A row's values as one JSON array; dates as YYYY-MM-DD, times as HH:MM."""

    def value(name: str, kind: str) -> Column:
        shown = clock_text(name) if kind.startswith("timestamp") else F.col(name)
        text = F.to_json(F.array(shown))  # an array of one, whose brackets go
        return F.substring(text, F.lit(2), F.length(text) - 2)

    return F.concat(F.lit("["), F.concat_ws(",", *[value(*column) for column in df.dtypes]), F.lit("]"))


def sorted_lines(df: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """Each row as ``line``, with ``pos``: how many rows sort before it, nulls last.

    Rows are dealt to ranges of the order and ranked there, so no task sees them all.
    """
    keys = [F.col(c).asc_nulls_last() for c in order]
    rows = df.select(*order, json_line(df).alias("line")).repartitionByRange(*keys).withColumn("_part", F.spark_partition_id())
    rows = cut_lineage(df.sparkSession, rows)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    parts = parts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    rank = F.rank().over(Window.partitionBy("_part").orderBy(*keys)) - 1
    return rows.withColumn("_rank", rank).join(parts, "_part").select((F.col("_before") + F.col("_rank")).alias("pos"), "line")


def dashboard_files(t: TableSet, cfg: Config, out: str) -> DataFrame:
    """Publish the dashboard's reports as text files of JSON lines, sorted within and across files.

    Returns report, pos (rows of the report that sort before; ties share one) and line.
    """
    spark = t.providers.sparkSession
    plans = (slots.doctor_slot_utilization, therapy.therapist_slot_utilization, drilldown.day_preferred_windows)
    reports = {plan.__name__: cut_lineage(spark, sorted_lines(plan(t, cfg), DASHBOARD_ORDER[plan.__name__])) for plan in plans}
    files = {name: lines.orderBy("pos", "line").select("line") for name, lines in reports.items()}
    _write(t, cfg, out, "dashboard_files", files, file_format="text")
    return reduce(DataFrame.unionByName, [lines.select(F.lit(name).alias("report"), "pos", "line") for name, lines in reports.items()])


def provider_dictionary(t: TableSet, cfg: Config, anchor: DataFrame | None = None) -> DataFrame:
    """Dense index and display label of the providers of an anchor report.

    The label is the stored name, or the id as text when the name is NULL or empty.
    """
    anchor = booking.lead_time_cohorts(t, cfg) if anchor is None else anchor
    idx = dense_index(anchor.select("provider_id"), "provider_id")
    names = t.providers.select(F.col("id").alias("provider_id"), "name")
    out = idx.join(names, "provider_id", "left")
    label = F.when(F.col("name").isNull() | (F.col("name") == ""), F.col("provider_id").cast("string")).otherwise(
        F.col("name")
    )
    return out.select("provider_id", "idx", label.alias("label"))


def _encode(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace provider_id by the dictionary index."""
    cols = [c for c in df.columns if c != "provider_id"]
    return df.join(dictionary.select("provider_id", "idx"), "provider_id").select("idx", *cols)


def _counts(manifest: DataFrame) -> DataFrame:
    return manifest.select("report", "rows")


def _restricted(anchor_name: str, anchor: DataFrame, others: dict[str, DataFrame]) -> dict[str, DataFrame]:
    anchor = cut_lineage(anchor.sparkSession, anchor)
    providers = cut_lineage(anchor.sparkSession, anchor.select("provider_id").distinct())
    out = {anchor_name: anchor}
    out.update({name: restrict_to(df, providers) for name, df in others.items()})
    return out


def hours_reports(t: TableSet, cfg: Config) -> dict[str, DataFrame]:
    return _restricted(
        "doctor_block_minutes",
        hours.doctor_block_minutes(t, cfg),
        {
            "doctor_slot_durations": hours.doctor_slot_durations(t, cfg),
            "doctor_shrinkage": hours.doctor_shrinkage(t, cfg),
            "doctor_channel_capability": hours.doctor_channel_capability(t, cfg),
            "doctor_daily_outcomes": booking.doctor_daily_outcomes(t, cfg),
        },
    )


def therapist_hours_reports(t: TableSet, cfg: Config) -> dict[str, DataFrame]:
    daily = cut_lineage(t.appointments.sparkSession, booking.therapist_daily_outcomes(t, cfg))
    return _restricted(
        "therapist_block_minutes",
        hours.therapist_block_minutes(t, cfg),
        {
            "therapist_slot_durations": hours.therapist_slot_durations(t, cfg),
            "therapist_shrinkage": hours.therapist_shrinkage(t, cfg),
            "therapist_channel_capability": hours.therapist_channel_capability(t, cfg),
            "therapist_daily_outcomes": daily,
            "therapist_untagged_outcomes": booking.therapist_untagged_outcomes(t, cfg, daily),
        },
    )


def booking_reports(t: TableSet, cfg: Config) -> dict[str, DataFrame]:
    counts = booking.counted_together(t, cfg)
    return _restricted(
        "lead_time_cohorts",
        counts.pop("lead_time_cohorts"),
        counts
        | {
            "capacity_by_hour": hours.capacity_by_hour(t, cfg),
            "capacity_by_weekday": hours.capacity_by_weekday(t, cfg),
            "reschedule_recovery": booking.reschedule_recovery(t, cfg),
            "first_vs_returning": booking.first_vs_returning(t, cfg),
        },
    )


def overbooking_reports(t: TableSet, cfg: Config) -> dict[str, DataFrame]:
    counts = risk.counted_together(t, cfg)
    return _restricted("risk_cohorts", counts.pop("risk_cohorts"), counts | {"release_refill": risk.release_refill(t, cfg)})


def therapy_booking_reports(t: TableSet, cfg: Config) -> dict[str, DataFrame]:
    counts = risk.counted_together(t, cfg, THERAPIST)
    return _restricted("therapy_risk_cohorts", counts.pop("therapy_risk_cohorts"), counts)


def _options(t: TableSet, cfg: Config) -> dict:
    """What every publishing step records and checks besides the reports."""
    return {"inputs": t.version, "check": t.check_unchanged, "utc_offset_minutes": cfg.utc_offset_minutes}


def _write(t: TableSet, cfg: Config, out: str, name: str, reports: dict[str, DataFrame], **options) -> DataFrame:
    return write_snapshot(t.providers.sparkSession, reports, out, name, cfg.as_of, **_options(t, cfg), **options)


def _publish_plain(t: TableSet, cfg: Config, out: str, name: str, reports: dict[str, DataFrame]) -> DataFrame:
    return _counts(_write(t, cfg, out, name, reports))


def _publish_encoded(t: TableSet, cfg: Config, out: str, name: str, reports: dict[str, DataFrame]) -> DataFrame:
    """Write the reports with providers encoded by a dictionary of the anchor's providers.

    Counts are those of the restricted reports; the dictionary is written
    beside them as ``provider_dictionary`` and not counted.
    """
    anchor = next(iter(reports.values()))
    dictionary = cut_lineage(anchor.sparkSession, provider_dictionary(t, cfg, anchor))  # every report is joined to it
    encoded = {k: _encode(v, dictionary) for k, v in reports.items()}
    encoded["provider_dictionary"] = dictionary
    manifest = _write(t, cfg, out, name, encoded)
    return _counts(manifest).where(F.col("report") != "provider_dictionary")


def hours_utilization_bundle(t: TableSet, cfg: Config, out: str) -> DataFrame:
    return _publish_plain(t, cfg, out, "hours_utilization_bundle", hours_reports(t, cfg))


def therapist_hours_bundle(t: TableSet, cfg: Config, out: str) -> DataFrame:
    return _publish_plain(t, cfg, out, "therapist_hours_bundle", therapist_hours_reports(t, cfg))


def booking_analysis_bundle(t: TableSet, cfg: Config, out: str) -> DataFrame:
    return _publish_encoded(t, cfg, out, "booking_analysis_bundle", booking_reports(t, cfg))


def overbooking_bundle(t: TableSet, cfg: Config, out: str) -> DataFrame:
    return _publish_encoded(t, cfg, out, "overbooking_bundle", overbooking_reports(t, cfg))


def therapy_booking_bundle(t: TableSet, cfg: Config, out: str) -> DataFrame:
    return _publish_encoded(t, cfg, out, "therapy_booking_bundle", therapy_booking_reports(t, cfg))


def day_reports(t: TableSet, cfg: Config, providers=None) -> dict[str, DataFrame]:
    return {
        "provider_lookup": drilldown.provider_lookup(t, cfg, providers),
        "provider_configs": drilldown.provider_configs(t, cfg, providers),
        "day_slot_supply": drilldown.day_slot_supply(t, cfg, providers),
        "day_preferred_windows": drilldown.day_preferred_windows(t, cfg, providers),
        "day_appointment_mix": drilldown.day_appointment_mix(t, cfg, providers),
    }


def week_reports(t: TableSet, cfg: Config, providers=None) -> dict[str, DataFrame]:
    return {
        "provider_lookup": drilldown.provider_lookup(t, cfg, providers),
        "provider_configs": drilldown.provider_configs(t, cfg, providers),
        "week_appointments": drilldown.week_appointments(t, cfg, providers),
        "week_slot_supply": drilldown.week_slot_supply(t, cfg, providers),
        "week_locations": drilldown.week_locations(t, cfg, providers),
    }


def provider_documents(reports: dict[str, DataFrame]) -> DataFrame:
    """One JSON document per provider: {report: [row objects]} over the given reports.

    Every document has all reports, an empty one as ``[]``; NULL fields are kept.
    Only one provider's drill-down rows are gathered in one place.
    """
    parts = None
    for name, df in reports.items():
        item = F.to_json(F.struct(*[c for c in df.columns if c != "provider_id"]), {"ignoreNullFields": "false"})
        rows = df.select("provider_id", F.lit(name).alias("report"), item.alias("row"))
        parts = rows if parts is None else parts.unionByName(rows)

    def report_json(name: str) -> Column:
        rows = F.array_sort(F.collect_list(F.when(F.col("report") == name, F.col("row"))))
        return F.concat(F.lit(f'"{name}":['), F.concat_ws(",", rows), F.lit("]"))

    members = F.concat_ws(",", *[report_json(name) for name in reports])
    return parts.groupBy("provider_id").agg(F.concat(F.lit("{"), members, F.lit("}")).alias("doc"))


def _publish_drilldown(t: TableSet, cfg: Config, out: str, name: str, reports: dict[str, DataFrame]) -> DataFrame:
    tables = dict(reports)
    tables["documents"] = provider_documents(reports)
    manifest = _write(t, cfg, out, name, tables)
    return _counts(manifest).where(F.col("report") != "documents")


def day_drilldown(t: TableSet, cfg: Config, out: str, providers=None) -> DataFrame:
    return _publish_drilldown(t, cfg, out, "day_drilldown", day_reports(t, cfg, providers))


def week_drilldown(t: TableSet, cfg: Config, out: str, providers=None) -> DataFrame:
    return _publish_drilldown(t, cfg, out, "week_drilldown", week_reports(t, cfg, providers))


# Columns of the week drill-down reports, side by side.
WEEK_COLUMNS = {
    "name": "string", "code": "string", "program": "string", "status": "string", "dt": "date", "hr": "int",
    "typ": "string", "dur": "bigint", "mins": "bigint", "n": "bigint", "slots": "bigint", "booked": "bigint",
    "locality": "string", "city": "string", "label": "string",
}


def week_rows(t: TableSet, cfg: Config) -> DataFrame:
    """All rows of the week drill-down reports in one table; columns that a report lacks are NULL."""
    parts = []
    for report, df in week_reports(t, cfg).items():
        own = [(F.col(c) if c in df.columns else F.lit(None)).cast(kind).alias(c) for c, kind in WEEK_COLUMNS.items()]
        parts.append(df.select("provider_id", F.lit(report).alias("report"), *own))
    return reduce(DataFrame.unionByName, parts)


def week_drilldown_changes(t: TableSet, before: TableSet, cfg: Config) -> DataFrame:
    """Rows added to and removed from each provider's week drill-down since ``before``; a changed row shows as both."""
    changes = snapshot_diff(week_rows(before, cfg), week_rows(t, cfg))
    return changes.select("provider_id", "report", "side", *WEEK_COLUMNS)


def clinic_data_audit(t: TableSet, cfg: Config, out: str) -> DataFrame:
    """Write faulty source rows to a quarantine table and return their number per table and fault."""
    spark = t.providers.sparkSession
    _write(t, cfg, out, "clinic_data_audit", {"quarantine": audit.faulty_rows(t, cfg)})
    return audit.fault_counts(read_report(spark, out, "clinic_data_audit", "quarantine"))


def provider_payloads(t: TableSet, cfg: Config) -> DataFrame:
    """Each provider's week appointment rows as one JSON array, sorted by dt, hr, code, program, status."""
    w = drilldown.week_appointments(t, cfg)
    item = F.struct(
        F.date_format("dt", "yyyy-MM-dd").alias("dt"), "hr", "code", "program", "status", "n", "mins"
    )
    g = w.groupBy("provider_id").agg(F.array_sort(F.collect_list(item)).alias("_items"))
    return g.select("provider_id", F.size("_items").cast("long").alias("rows"), F.to_json("_items").alias("doc"))


def all_reports(t: TableSet, cfg: Config) -> dict[str, DataFrame]:
    """The 44 published reports, bundle restrictions applied, drill-down lookups once."""
    candidates = therapy.materialized_candidates(t, cfg)
    programs = cut_lineage(t.appointments.sparkSession, therapy.therapist_program(t, cfg))
    out = {
        "doctor_slot_utilization": slots.doctor_slot_utilization(t, cfg),
        "therapy_slot_candidates": candidates,
        "therapy_creditable_appointments": therapy.therapy_creditable_appointments(t, cfg),
        "therapist_program": programs,
        "therapist_slot_utilization": therapy.therapist_slot_utilization(t, cfg, candidates, programs),
    }
    for group in (hours_reports, therapist_hours_reports, booking_reports, overbooking_reports,
                  therapy_booking_reports, day_reports, week_reports):
        out.update(group(t, cfg))
    return out


def publish_snapshot(t: TableSet, cfg: Config, out: str) -> DataFrame:
    """Write all 44 reports as one snapshot and return its manifest (report, rows, as_of)."""
    return _write(t, cfg, out, "snapshot", all_reports(t, cfg))


def hourly_refresh(t: TableSet, cfg: Config, out: str) -> DataFrame:
    """Recompute doctor and therapist slot utilization and publish each only if changed.

    Returns report and the row count of the published version after the run.
    """
    spark = t.providers.sparkSession
    rows = []
    for name, df in (
        ("doctor_slot_utilization", slots.doctor_slot_utilization(t, cfg)),
        ("therapist_slot_utilization", therapy.therapist_slot_utilization(t, cfg)),
    ):
        publish_if_changed(spark, df, out, name, cfg.as_of, **_options(t, cfg))
        m = read_manifest(spark, out, name).where(F.col("report") == name).select("rows").first()
        rows.append((name, int(m["rows"])))
    return spark.createDataFrame(rows, "report string, rows bigint")


def publish_doctor_utilization_if_changed(t: TableSet, cfg: Config, out: str) -> DataFrame:
    """Publish the doctor slot utilization report only if its rows changed."""
    spark = t.providers.sparkSession
    report = slots.doctor_slot_utilization(t, cfg)
    return publish_if_changed(spark, report, out, "doctor_slot_utilization", cfg.as_of, **_options(t, cfg))


def risk_cohorts_diff(t: TableSet, cfg: Config, later: Config) -> DataFrame:
    """Rows added and removed between the risk cohorts at two reporting dates."""
    return snapshot_diff(risk.risk_cohorts(t, cfg), risk.risk_cohorts(t, later))


def load_clinic_tables(spark: SparkSession, t: TableSet) -> DataFrame:
    """Row counts of the staged tables, one row per table."""
    return table_counts(spark, t)
