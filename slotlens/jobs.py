"""One entry point per report: ``job(spark, source, config=None) -> DataFrame``.

``source`` is a folder holding ``<table>.parquet`` for the nine clinic tables
(or a dict of DataFrames by table name). Nothing runs until the returned
DataFrame is written or collected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import datetime as dt
import hashlib

from slotlens.config import FORECAST_AS_OF, Config
from slotlens.plans import booking, drilldown, events, forecast, hours, idle, metrics, publishing, risk, slots, therapy
from slotlens.sources.snapshot import output_root, read_report, write_snapshot
from slotlens.sources.tables import TableSet, load_prior_tables, load_tables, record_tables, stage_tables
from slotlens.streaming import counts as streaming

Plan = Callable[[TableSet, Config], DataFrame]


def _source_key(source) -> str:
    return hashlib.sha1(str(source).encode()).hexdigest()[:12]


def _job(plan: Plan, default: Config = Config()) -> Callable[..., DataFrame]:
    def run(spark: SparkSession, source, config: Config | None = None) -> DataFrame:
        return plan(load_tables(spark, source), config or default)

    run.__name__ = plan.__name__
    run.__qualname__ = plan.__name__
    run.__doc__ = plan.__doc__
    return run


# Booking analysis (physicians, touched outcome).
lead_time_cohorts = _job(booking.lead_time_cohorts)
demand_by_hour = _job(booking.demand_by_hour)
demand_by_weekday = _job(booking.demand_by_weekday)
booking_creation_hour = _job(booking.booking_creation_hour)
lead_day_histogram = _job(booking.lead_day_histogram)
lead_by_hour = _job(booking.lead_by_hour)
lead_by_channel_week = _job(booking.lead_by_channel_week)
first_vs_returning = _job(booking.first_vs_returning)
slot_competition = _job(booking.slot_competition)
serial_reschedulers = _job(booking.serial_reschedulers)
reschedule_recovery = _job(booking.reschedule_recovery)
doctor_daily_outcomes = _job(booking.doctor_daily_outcomes)
therapist_daily_outcomes = _job(booking.therapist_daily_outcomes)
therapist_untagged_outcomes = _job(booking.therapist_untagged_outcomes)

# Lifecycle links.
successor_links = _job(booking.successor_links)
refill_flags = _job(booking.refill_flags)
first_booking_flags = _job(booking.first_booking_flags)
reschedule_chains = _job(booking.reschedule_chains)

# Overbooking risk (released outcome).
risk_cohorts = _job(risk.risk_cohorts)
release_refill = _job(risk.release_refill)
reschedule_matrix = _job(risk.reschedule_matrix)
risk_by_weekday = _job(risk.risk_by_weekday)
risk_by_hour = _job(risk.risk_by_hour)
therapy_risk_cohorts = _job(risk.therapy_risk_cohorts)
therapy_reschedule_matrix = _job(risk.therapy_reschedule_matrix)
refill_lag = _job(risk.refill_lag)
overbooking_forecast = _job(forecast.overbooking_forecast, Config(FORECAST_AS_OF))
overbooking_backtest = _job(forecast.overbooking_backtest, Config(FORECAST_AS_OF))

# Roster hours.
doctor_block_minutes = _job(hours.doctor_block_minutes)
therapist_block_minutes = _job(hours.therapist_block_minutes)
doctor_slot_durations = _job(hours.doctor_slot_durations)
therapist_slot_durations = _job(hours.therapist_slot_durations)
doctor_shrinkage = _job(hours.doctor_shrinkage)
therapist_shrinkage = _job(hours.therapist_shrinkage)
doctor_channel_capability = _job(hours.doctor_channel_capability)
therapist_channel_capability = _job(hours.therapist_channel_capability)
capacity_by_hour = _job(hours.capacity_by_hour)
capacity_by_weekday = _job(hours.capacity_by_weekday)
roster_idle_time = _job(idle.roster_idle_time)

# Slot utilization.
def _written(plan: Plan) -> Callable[..., DataFrame]:
    """A report that is kept as a table, each row stamped with as_of; returns the written rows."""

    def run(spark: SparkSession, source, config: Config | None = None) -> DataFrame:
        cfg, name = config or Config(), plan.__name__
        out = output_root(spark, f"{name}/{_source_key(source)}")
        report = plan(load_tables(spark, source), cfg).withColumn("as_of", F.lit(cfg.as_of))
        write_snapshot(spark, {name: report}, out, name, cfg.as_of)
        return read_report(spark, out, name, name).drop("as_of")

    run.__name__ = run.__qualname__ = plan.__name__
    run.__doc__ = plan.__doc__
    return run


doctor_slot_utilization = _written(slots.doctor_slot_utilization)
doctor_slot_utilization_by_id = _job(slots.doctor_slot_utilization_by_id)
appointment_slot_attribution = _job(slots.appointment_slot_attribution)
doctor_weekly_utilization = _job(slots.doctor_weekly_utilization)
therapy_slot_candidates = _job(therapy.therapy_slot_candidates)
therapy_creditable_appointments = _job(therapy.therapy_creditable_appointments)
therapist_program = _job(therapy.therapist_program)
tile_therapy_slots = _job(therapy.tile_therapy_slots)
credit_therapy_appointments = _job(therapy.credit_therapy_appointments)
therapy_tiling_audit = _job(therapy.therapy_tiling_audit)
therapist_slot_utilization = _written(therapy.therapist_slot_utilization)

# Day and week drill-downs (every provider; pass providers=[...] to narrow).
def _drill(plan: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    def run(spark: SparkSession, source, config: Config | None = None, providers=None) -> DataFrame:
        return plan(load_tables(spark, source), config or Config(), providers)

    run.__name__ = run.__qualname__ = plan.__name__
    run.__doc__ = plan.__doc__
    return run


provider_lookup = _drill(drilldown.provider_lookup)
provider_configs = _drill(drilldown.provider_configs)
day_slot_supply = _drill(drilldown.day_slot_supply)
day_preferred_windows = _drill(drilldown.day_preferred_windows)
day_appointment_mix = _drill(drilldown.day_appointment_mix)
week_appointments = _drill(drilldown.week_appointments)
week_slot_supply = _drill(drilldown.week_slot_supply)
week_locations = _drill(drilldown.week_locations)

# Derived rates.
utilization_rates = _job(metrics.utilization_rates)
fill_curve = _job(metrics.fill_curve)
cohort_risk_rates = _job(metrics.cohort_risk_rates)
hours_utilization = _job(metrics.hours_utilization)
provider_dictionary = _job(publishing.provider_dictionary)
provider_payloads = _job(publishing.provider_payloads)


# Published bundles. ``out`` defaults to a folder under slotlens.output.dir
# (or the warehouse); each run writes a fresh version.
# Their reports all come from one input version: a run fails if a file changed under it.
def _publish(plan: Callable[..., DataFrame], purpose: str) -> Callable[..., DataFrame]:
    def run(spark: SparkSession, source, config: Config | None = None, out: str | None = None) -> DataFrame:
        out = out or output_root(spark, f"{purpose}/{_source_key(source)}")
        return plan(record_tables(spark, source, f"{out}/inputs"), config or Config(), out)

    run.__name__ = run.__qualname__ = purpose
    run.__doc__ = plan.__doc__
    return run


hours_utilization_bundle = _publish(publishing.hours_utilization_bundle, "hours_utilization_bundle")
therapist_hours_bundle = _publish(publishing.therapist_hours_bundle, "therapist_hours_bundle")
booking_analysis_bundle = _publish(publishing.booking_analysis_bundle, "booking_analysis_bundle")
overbooking_bundle = _publish(publishing.overbooking_bundle, "overbooking_bundle")
therapy_booking_bundle = _publish(publishing.therapy_booking_bundle, "therapy_booking_bundle")
day_drilldown = _publish(publishing.day_drilldown, "day_drilldown")
week_drilldown = _publish(publishing.week_drilldown, "week_drilldown")
dashboard_files = _publish(publishing.dashboard_files, "dashboard_files")
publish_snapshot = _publish(publishing.publish_snapshot, "publish_snapshot")
hourly_refresh = _publish(publishing.hourly_refresh, "hourly_refresh")
clinic_data_audit = _publish(publishing.clinic_data_audit, "clinic_data_audit")
publish_if_changed = _publish(publishing.publish_doctor_utilization_if_changed, "publish_if_changed")


def load_clinic_tables(spark: SparkSession, source, config: Config | None = None, out: str | None = None) -> DataFrame:
    """Read the nine tables with declared schemas (failing on a missing or
    retyped column), write typed copies as one input version, and return the
    row count of each copy."""
    out = out or output_root(spark, f"load_clinic_tables/{_source_key(source)}")
    staged = stage_tables(spark, load_tables(spark, source), out)
    return publishing.load_clinic_tables(spark, staged)


def snapshot_diff(spark: SparkSession, source, config: Config | None = None, later: dt.date | None = None) -> DataFrame:
    """Rows added and removed between the physician risk cohorts at as_of and a week later."""
    cfg = config or Config()
    later_cfg = cfg.with_as_of(later or cfg.as_of + dt.timedelta(days=7))
    return publishing.risk_cohorts_diff(load_tables(spark, source), cfg, later_cfg)


def provider_week_payload_diff(spark: SparkSession, source, config: Config | None = None) -> DataFrame:
    """Rows of each provider's week drill-down that changed since the last publish.

    ``source`` also holds the tables as that publish saw them, as ``prior_<table>``.
    """
    tables = load_tables(spark, source)
    return publishing.week_drilldown_changes(tables, load_prior_tables(spark, source, tables), config or Config())


# Streaming counts over the appointments table of ``source`` (or ``stream_source``).
def _stream(plan: Plan, purpose: str) -> Callable[..., DataFrame]:
    def run(
        spark: SparkSession,
        source,
        config: Config | None = None,
        stream_source: str | None = None,
        out: str | None = None,
        max_files_per_trigger: int | None = None,
    ) -> DataFrame:
        path, cfg = stream_source or f"{str(source).rstrip('/')}/appointments.parquet", config or Config()
        # Progress counts only for the settings it was made with, such as the reporting date.
        root = f"{out or output_root(spark, purpose)}/{_source_key((path, cfg))}"
        return streaming.run_counts(
            spark, load_tables(spark, source), plan, cfg, path, f"{root}/counts", f"{root}/checkpoint", max_files_per_trigger
        )

    run.__name__ = run.__qualname__ = purpose
    run.__doc__ = f"Streaming version of {plan.__name__}: the same rows once the whole table has arrived."
    return run


streaming_daily_outcomes = _stream(booking.doctor_daily_outcomes, "streaming_daily_outcomes")
streaming_risk_cohorts = _stream(risk.risk_cohorts, "streaming_risk_cohorts")


# The interval operators on the shared events table (``<source>/events.parquet``).
def event_interval_tiling(spark: SparkSession, source, config: Config | None = None) -> DataFrame:
    """Greedy non-overlapping tiling of each user's event intervals."""
    cfg = config or Config()
    return events.event_interval_tiling(spark.read.parquet(f"{str(source).rstrip('/')}/events.parquet"), cfg.range_bin_minutes)


def event_hour_split(spark: SparkSession, source, config: Config | None = None) -> DataFrame:
    """Minutes of each user's event intervals per hour of day."""
    return events.event_hour_split(spark.read.parquet(f"{str(source).rstrip('/')}/events.parquet"))
