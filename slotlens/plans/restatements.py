"""DuckDB statements that restate each report's rules in plain SQL.

They serve as independent checks of the Spark plans: run over the same
tables, registered as views under their table names, they must return the
same rows. Each lives in its own ``.sql`` file beside the plans.

A statement may build on another report's restatement by naming it between
at signs (``@risk_cohorts@``); the named SQL is inlined as a subquery.
"""

from __future__ import annotations

import re
from importlib import resources

# Report name -> file holding its SQL restatement.
RESTATED_SQL: dict[str, str] = {
    "reschedule_chains": "lifecycle_reschedule_chains.sql",
    "refill_flags": "lifecycle_refill_flags.sql",
    "first_booking_flags": "lifecycle_first_booking_flags.sql",
    "doctor_slot_durations": "hours_doctor_slot_durations.sql",
    "therapist_slot_durations": "hours_therapist_slot_durations.sql",
    "doctor_channel_capability": "hours_doctor_channel_capability.sql",
    "capacity_by_hour": "hours_capacity_by_hour.sql",
    "capacity_by_weekday": "hours_capacity_by_weekday.sql",
    "therapy_creditable_appointments": "therapy_creditable_appointments.sql",
    "therapist_program": "therapy_therapist_program.sql",
    "provider_lookup": "drilldown_provider_lookup.sql",
    "provider_configs": "drilldown_provider_configs.sql",
    "day_preferred_windows": "drilldown_day_preferred_windows.sql",
    "day_appointment_mix": "drilldown_day_appointment_mix.sql",
    "week_appointments": "drilldown_week_appointments.sql",
    "week_slot_supply": "drilldown_week_slot_supply.sql",
    "week_locations": "drilldown_week_locations.sql",
    "provider_payloads": "drilldown_provider_payloads.sql",
    "event_interval_tiling": "events_interval_tiling.sql",
    "event_hour_split": "events_hour_split.sql",
    "load_clinic_tables": "publishing_table_counts.sql",
    "week_drilldown": "publishing_week_drilldown_counts.sql",
    "overbooking_forecast": "forecast_overbooking_forecast.sql",
    "overbooking_backtest": "forecast_overbooking_backtest.sql",
    "clinic_data_audit": "audit_clinic_data_audit.sql",
}

_INCLUDE = re.compile(r"@(\w+)@")


def restated_sql(report: str) -> str:
    """The SQL restatement of a report, with included restatements inlined."""
    text = resources.files("slotlens.plans").joinpath(RESTATED_SQL[report]).read_text()
    return _INCLUDE.sub(lambda m: "(" + restated_sql(m.group(1)).strip().rstrip(";") + ")", text)
