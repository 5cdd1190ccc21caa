"""Hand-worked cases for the outcome, lead-time and lifecycle rules."""

from __future__ import annotations

import datetime as dt

from slotlens.config import Config
from slotlens.plans import booking, risk
from tests.builders import table_set

START = dt.datetime(2024, 3, 10, 10, 10)
# Made-up clinic rows for these cases.
PROVIDERS = [{"id": 1, "name": "Dr A", "is_physician": 1, "is_therapist": 0}]
TYPES = [{"id": 1, "code": "SC", "name": "Screening Call"}, {"id": 2, "code": "FU", "name": "Follow Up"}]


def _appt(i, status, updated, rescheduled=None, created=dt.datetime(2024, 3, 1, 9, 0), start=START, **extra):
    row = {
        "id": i, "provider_id": 1, "patient_id": 100 + i, "type_id": 1, "location_id": 5,
        "start_time": start, "end_time": start + dt.timedelta(minutes=15), "status": status,
        "mode": "offline", "created_at": created, "updated_at": updated, "rescheduled_at": rescheduled,
    }
    row.update(extra)
    return row


def d(day, h, m):
    return dt.datetime(2024, 3, day, h, m)


OUTCOME_ROWS = [
    _appt(1, "COMPLETED", d(10, 10, 30)),
    _appt(2, "MISSED", d(10, 9, 0)),
    _appt(3, "RESCHEDULED", d(10, 12, 0), rescheduled=d(8, 10, 0)),
    _appt(4, "CANCELLED", d(10, 10, 10)),
    _appt(5, "CANCELLED", d(9, 10, 50)),
    _appt(6, "CANCELLED", d(9, 11, 0)),
    _appt(7, "SCHEDULED", d(10, 11, 0)),
]


def test_touched_and_released_outcomes(spark):
    t = table_set(spark, providers=PROVIDERS, consult_types=TYPES, appointments=OUTCOME_ROWS)
    cfg = Config()
    touched = {r["outcome"]: r["n"] for r in booking.doctor_daily_outcomes(t, cfg).collect()}
    assert touched == {"c": 1, "n": 2, "x": 3}
    released = sorted((r["outcome"], r["late"], r["n"]) for r in risk.risk_cohorts(t, cfg).collect())
    # The fifth row is 23 h 20 min ahead but crosses 24 hour boundaries, so it is not late.
    assert released == [("c", 0, 1), ("n", 0, 2), ("r", 0, 1), ("x", 0, 1), ("x", 1, 1)]


def test_lead_buckets(spark):
    start = dt.datetime(2024, 3, 10, 4, 30)
    created = [
        (dt.datetime(2024, 3, 11, 4, 30, 0), 0, 0),
        (dt.datetime(2024, 3, 10, 4, 30, 40), 1, 0),
        (dt.datetime(2024, 3, 10, 2, 30, 40), 2, 0),
        (dt.datetime(2024, 3, 9, 18, 30, 0), 2, 0),
        (dt.datetime(2024, 3, 9, 18, 29, 0), 3, 1),
        (dt.datetime(2024, 3, 6, 4, 30, 0), 5, 3),
        (dt.datetime(2024, 2, 24, 4, 30, 0), 7, 6),
    ]
    rows = [_appt(i, "COMPLETED", start, created=c, start=start) for i, (c, _, _) in enumerate(created)]
    t = table_set(spark, providers=PROVIDERS, consult_types=TYPES, appointments=rows)
    cohorts = sorted((r["bucket"], r["n"]) for r in booking.lead_time_cohorts(t, Config()).collect())
    want = {}
    for _, b, _ in created:
        want[b] = want.get(b, 0) + 1
    assert cohorts == sorted(want.items())
    risk_b = sorted((r["bucket"], r["n"]) for r in risk.risk_cohorts(t, Config()).collect())
    want_r = {}
    for _, _, b in created:
        want_r[b] = want_r.get(b, 0) + 1
    assert risk_b == sorted(want_r.items())


def test_successor_refill_and_first_booking(spark):
    move = d(5, 12, 0)
    rows = [
        _appt(1, "RESCHEDULED", move, rescheduled=move, patient_id=9),
        # Candidates of the same patient: 5 min 1 s before, exactly 5 min before, 1 min after.
        _appt(2, "SCHEDULED", move, created=move - dt.timedelta(minutes=5, seconds=1), patient_id=9,
              start=d(12, 10, 10)),
        _appt(3, "SCHEDULED", move, created=move - dt.timedelta(minutes=5), patient_id=9, start=d(13, 10, 10)),
        _appt(4, "SCHEDULED", move, created=move + dt.timedelta(minutes=1), patient_id=9, start=d(14, 10, 10)),
        # The only later booking on the released slot is itself cancelled.
        _appt(5, "CANCELLED", d(6, 9, 0), created=d(6, 8, 0), patient_id=50),
        # Another patient creates bookings at t, t + 60 s and t + 61 s.
        _appt(6, "COMPLETED", d(7, 9, 0), created=d(1, 8, 0), patient_id=77),
        _appt(7, "COMPLETED", d(7, 9, 0), created=d(1, 8, 0) + dt.timedelta(seconds=60), patient_id=77),
        _appt(8, "COMPLETED", d(7, 9, 0), created=d(1, 8, 0) + dt.timedelta(seconds=61), patient_id=77),
    ]
    t = table_set(spark, providers=PROVIDERS, consult_types=TYPES, appointments=rows)
    cfg = Config()
    links = {r["appt_id"]: r["successor_id"] for r in booking.successor_links(t, cfg).collect()}
    assert links[1] == 3
    flags = {r["appt_id"]: (r["refilled_any"], r["refilled_kept"]) for r in booking.refill_flags(t, cfg).collect()}
    assert flags[1] == (1, 0)
    firsts = {r["appt_id"]: r["is_first"] for r in booking.first_booking_flags(t, cfg).collect()}
    assert (firsts[6], firsts[7], firsts[8]) == (1, 1, 0)
    assert (firsts[1], firsts[2]) == (1, 0)


def test_serial_rescheduler_buckets(spark):
    rows, i = [], 0
    for patient, moves in ((1, 1), (2, 4), (3, 6)):
        for _ in range(moves):
            i += 1
            rows.append(_appt(i, "RESCHEDULED", d(9, 9, 0), rescheduled=d(9, 9, 0), patient_id=patient))
    t = table_set(spark, providers=PROVIDERS, consult_types=TYPES, appointments=rows)
    got = sorted((r["rc_b"], r["patients"], r["reschedules"]) for r in booking.serial_reschedulers(t, Config()).collect())
    assert got == [(1, 1, 1), (4, 2, 10)]
