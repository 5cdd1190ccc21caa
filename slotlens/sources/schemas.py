"""Declared schemas of the nine clinic input tables.

Keys are 64-bit integers, flags are int 0/1 and timestamps are UTC wall-clock
values without a zone (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in cols])


L, I, S, T = LongType(), IntegerType(), StringType(), TimestampNTZType()

CUTOFF_SCOPE = StructType(
    [StructField("cutoffMins", IntegerType(), True), StructField("locationType", StringType(), True)]
)

SCHEMAS: dict[str, StructType] = {
    "providers": _schema(("id", L), ("name", S), ("is_physician", I), ("is_therapist", I), ("deleted_at", T)),
    "locations": _schema(("id", L), ("name", S), ("city", S), ("locality", S), ("deleted_at", T)),
    "consult_types": _schema(("id", L), ("code", S), ("name", S), ("deleted_at", T)),
    "appointment_blocks": _schema(
        ("id", L), ("provider_id", L), ("start_time", T), ("end_time", T), ("is_bookable", I), ("deleted_at", T)
    ),
    "block_type_maps": _schema(
        ("appointment_block_id", L),
        ("consultation_type_id", L),
        ("program", S),
        ("offline_location_id", L),
        ("online_location_id", L),
        ("deleted_at", T),
    ),
    "roster_slots": _schema(
        ("provider_id", L),
        ("block_id", L),
        ("type_id", L),
        ("location_id", L),
        ("program", S),
        ("start_time", T),
        ("end_time", T),
        ("is_realized", I),
        ("is_booked", I),
        ("available_for_booking", I),
        ("in_repeat_boundary", I),
        ("overlaps_non_bookable_block", I),
        ("overlaps_other_booked_type", I),
    ),
    "appointments": _schema(
        ("id", L),
        ("provider_id", L),
        ("patient_id", L),
        ("type_id", L),
        ("location_id", L),
        ("start_time", T),
        ("end_time", T),
        ("status", S),
        ("mode", S),
        ("program", S),
        ("created_at", T),
        ("updated_at", T),
        ("rescheduled_at", T),
        ("deleted_at", T),
    ),
    "type_configs": _schema(
        ("provider_id", L), ("type_id", L), ("program", S), ("duration_mins", I), ("deleted_at", T)
    ),
    "preferred_windows": _schema(
        ("provider_id", L),
        ("type", S),
        ("location_type", S),
        ("slot_category", S),
        ("start_time", T),
        ("end_time", T),
        ("cutoff_scopes", ArrayType(CUTOFF_SCOPE, True)),
        ("deleted_at", T),
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)
