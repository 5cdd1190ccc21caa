"""Reports on a few made-up clinic rows whose results were worked out by hand.

Times are UTC; the clinic's day starts at 18:30 UTC of the day before.
"""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
import tempfile

from slotlens.config import Config
from slotlens.plans import booking, hours, slots, therapy
from tests.builders import table_set

CFG = Config()
DAY = dt.date(2024, 4, 10)
PROVIDERS = [
    {"id": 1, "name": "Dr A", "is_physician": 1, "is_therapist": 0},
    {"id": 2, "name": "T B", "is_physician": 0, "is_therapist": 1},
]
TYPES = [
    {"id": 1, "code": "SC", "name": "Screening Call"},
    {"id": 2, "code": "FU", "name": "Follow Up"},
    {"id": 5, "code": "TH", "name": "Therapy Session"},
]
PLACES = [{"id": 0, "name": "Any Location"}, {"id": 7, "name": "Clinic", "city": "X", "locality": "Y"}]


def at(hour: int, minute: int = 0, day: dt.date = DAY) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(hour, minute))


def slot(start, minutes, provider=1, block=10, type_id=1, location=7, **flags):
    row = {
        "provider_id": provider, "block_id": block, "type_id": type_id, "location_id": location, "start_time": start,
        "end_time": start + dt.timedelta(minutes=minutes), "is_realized": 1, "is_booked": 0, "available_for_booking": 1,
        "in_repeat_boundary": 0, "overlaps_non_bookable_block": 0, "overlaps_other_booked_type": 0,
    }
    return row | flags


def booked(i, start, status="COMPLETED", provider=1, type_id=1, minutes=15, **more):
    row = {
        "id": i, "provider_id": provider, "patient_id": i, "type_id": type_id, "location_id": 7, "start_time": start,
        "end_time": start + dt.timedelta(minutes=minutes), "status": status, "mode": "offline",
        "created_at": start - dt.timedelta(days=2), "updated_at": start + dt.timedelta(hours=1),
    }
    return row | more


def block(i, start, end, provider=1, bookable=1):
    return {"id": i, "provider_id": provider, "start_time": start, "end_time": end, "is_bookable": bookable}


OFFLINE = {"appointment_block_id": 10, "consultation_type_id": 1, "offline_location_id": 7}
GENERIC = {"appointment_block_id": 10, "consultation_type_id": 1, "online_location_id": 0}


def doctor_tables(spark, slot_rows, appointments=()):
    return table_set(
        spark, providers=PROVIDERS, consult_types=TYPES, locations=PLACES, block_type_maps=[OFFLINE, GENERIC],
        roster_slots=slot_rows, appointments=list(appointments),
    )


def test_which_doctor_slots_qualify(spark):
    rows = [
        slot(at(5), 10),
        slot(at(6), 10, is_realized=0),
        slot(at(7), 10, overlaps_non_bookable_block=1),
        slot(at(8), 10, in_repeat_boundary=1),  # a screening slot inside the repeat boundary is not on offer
        slot(at(9), 10, available_for_booking=0, is_booked=1),
        slot(at(10), 10, available_for_booking=0, is_booked=1, overlaps_other_booked_type=1),
        slot(at(11), 5, type_id=2, in_repeat_boundary=1),
        slot(at(12), 5, type_id=2),
        slot(at(13), 10, location=4),  # not a place that the block offers
    ]
    kept = slots.doctor_slots(doctor_tables(spark, rows), CFG).collect()
    assert sorted((r["start_time"].hour, r["typ"]) for r in kept) == [(5, "SC"), (9, "SC"), (11, "RPT")]


def test_generic_twin_goes_and_earliest_end_wins(spark):
    rows = [slot(at(5), 15), slot(at(5), 10), slot(at(5), 10, location=0), slot(at(6), 10, location=0)]
    kept = slots.doctor_slots(doctor_tables(spark, rows), CFG).collect()
    found = sorted((r["start_time"].hour, r["location_id"], r["end_time"].minute, r["channel"]) for r in kept)
    assert found == [(5, 7, 10, "Offline"), (6, 0, 10, "Online")]


def test_attribution_lists_every_creditable_appointment(spark):
    early = dt.date(2024, 1, 15)  # before any slot of the report
    appointments = [
        booked(1, at(5, 5)),
        booked(2, at(5, 7), "MISSED"),
        booked(3, at(9)),
        booked(4, at(5, 5, early)),
        booked(5, at(5, 5), "CANCELLED", updated_at=at(1)),  # given up in time: not creditable
    ]
    t = doctor_tables(spark, [slot(at(5), 10), slot(at(5, 5), 10)], appointments)
    found = {r["appt_id"]: (r["credit"], r["slot_start"], r["channel"]) for r in slots.appointment_slot_attribution(t, CFG).collect()}
    assert found == {
        1: ("COMPLETED", at(5, 5), "Offline"),
        2: ("No Show", at(5, 5), "Offline"),
        3: ("COMPLETED", None, None),
        4: ("COMPLETED", None, None),
    }
    day = slots.doctor_slot_utilization(t, CFG).collect()
    assert [(r["dt"], r["sc_slots"], r["sc_off_gross_slots"], r["sc_off_net_slots"]) for r in day] == [(DAY, 2, 1, 1)]


def test_shrinkage_of_blockers_that_reach_far(spark):
    blocks = [
        block(1, at(5), at(7)),
        block(2, at(9), at(10)),
        block(3, at(6, 30), at(9, 15), bookable=0),
        block(4, at(9, 45), dt.datetime(9999, 12, 31), bookable=0),
        block(5, at(5), at(7), provider=2, bookable=0),  # another provider's
    ]
    t = table_set(spark, providers=PROVIDERS, appointment_blocks=blocks)
    assert [(r["provider_id"], r["dt"], r["mins"]) for r in hours.doctor_shrinkage(t, CFG).collect()] == [(1, DAY, 60)]


def test_capacity_by_local_hour_and_weekday(spark):
    t = table_set(spark, providers=PROVIDERS, appointment_blocks=[block(1, at(4, 45), at(6))])
    # 10:15 to 11:30 local, on a Wednesday.
    by_hour = {r["hr"]: r["mins"] for r in hours.capacity_by_hour(t, CFG).collect()}
    assert {h: m for h, m in by_hour.items() if m} == {10: 45, 11: 30}
    assert sum(r["mins"] for r in hours.capacity_by_weekday(t, CFG).collect()) == 75


def test_reschedule_recovery_finds_new_booking_and_refill(spark):
    moved = at(5, day=dt.date(2024, 4, 8))
    appointments = [
        booked(1, at(5), "RESCHEDULED", patient_id=50, updated_at=moved, rescheduled_at=moved),
        booked(2, at(5, day=dt.date(2024, 4, 13)), patient_id=50, created_at=moved + dt.timedelta(minutes=2)),
        booked(3, at(5), patient_id=60, created_at=moved + dt.timedelta(hours=3)),
    ]
    t = table_set(spark, providers=PROVIDERS, consult_types=TYPES, appointments=appointments)
    (row,) = booking.reschedule_recovery(t, CFG).collect()
    assert (row["provider_id"], row["typ"], row["new_outcome"], row["slot_refilled"], row["n"]) == (1, "SC", "c", 1, 1)


def test_therapy_slots_tile_without_overlap(spark):
    rows = [slot(at(5, m), 40, provider=2, block=20, type_id=5) for m in (0, 30, 40)]
    maps = [{"appointment_block_id": 20, "consultation_type_id": 5, "offline_location_id": 7}]
    t = table_set(
        spark, providers=PROVIDERS, consult_types=TYPES, locations=PLACES, block_type_maps=maps, roster_slots=rows,
        appointment_blocks=[block(20, at(5), at(7), provider=2)],
    )
    kept = therapy.tile_therapy_slots(t, CFG)
    starts = [c for c in kept.columns if "start" in c][0]
    assert len({r[starts] for r in kept.collect()}) == kept.count() == 2


RUN = """
import sys
from slotlens import jobs
from slotlens.session import build_session
spark = build_session("local[2]", **{"spark.ui.enabled": "false", "spark.sql.warehouse.dir": sys.argv[1],
                                     "spark.sql.shuffle.partitions": "4"})
print("published", jobs.publish_if_changed(spark, sys.argv[2]).first()["published"])
"""


def test_a_later_session_knows_what_was_published():
    warehouse, folder = tempfile.mkdtemp(prefix="warehouse-"), os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"PYTHONPATH": os.pathsep.join([root, os.environ.get("PYTHONPATH", "")])}
    said = [
        subprocess.run([sys.executable, "-c", RUN, warehouse, folder], env=env, capture_output=True, text=True, check=True).stdout
        for _ in range(2)
    ]
    assert ["published True" in said[0], "published False" in said[1]] == [True, True]
