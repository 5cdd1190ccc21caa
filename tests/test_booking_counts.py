"""Every count of bookings against a plain loop over the same rows, alone and in one pass."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from slotlens import jobs
from slotlens.config import Config
from slotlens.plans import booking, risk
from slotlens.plans.base import PHYSICIAN, THERAPIST
from slotlens.sources.tables import load_tables
from tests.builders import table_set
from tests.compare import spark_rows
from tests.test_hand_worked import DAY, PROVIDERS, TYPES, at, booked

OFFSET = dt.timedelta(minutes=330)
AS_OF = dt.date(2024, 5, 5)
FOLDERS = ["odd", "sf0.001"]


def _folder(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(_folder(folder), f"{table}.parquet")).to_pylist()


def _step(value: int, *limits: int) -> int:
    """How many of the limits the value exceeds."""
    return sum(value > limit for limit in limits)


def _whole(t: dt.datetime, seconds: int) -> int:
    return (t - dt.datetime(1970, 1, 1)) // dt.timedelta(seconds=seconds)


def plain_bookings(folder: str, role: str, days: int) -> list[dict]:
    """Ended bookings of the role's live providers from so many days before the report, with all that is counted."""
    codes = ("SC", "FU", "RR", "PQ") if role == PHYSICIAN else ("TH",)
    providers = [p for p in _rows(folder, "providers") if p[role] == 1 and p["deleted_at"] is None]
    types = [t for t in _rows(folder, "consult_types") if t["code"] in codes]
    appointments = [a for a in _rows(folder, "appointments") if a["deleted_at"] is None]
    first: dict[int, dt.datetime] = {}
    for a in appointments:
        if a["patient_id"] is not None:
            first[a["patient_id"]] = min(a["created_at"], first.get(a["patient_id"], a["created_at"]))
    found = []
    for a in appointments:
        start, made, status = a["start_time"] + OFFSET, a["created_at"] + OFFSET, a["status"]
        letter = {"COMPLETED": "c", "MISSED": "n", "RESCHEDULED": "r", "CANCELLED": "x"}.get(status)
        if letter is None or start.date() < AS_OF - dt.timedelta(days=days):
            continue
        moved = a["rescheduled_at"] or a["updated_at"]
        in_time = letter in "rx" and moved < a["start_time"]
        lead, notice = (start.date() - made.date()).days, (start.date() - (moved + OFFSET).date()).days
        minutes = _whole(a["start_time"], 60) - _whole(a["created_at"], 60)
        row = {
            "id": a["id"], "moved": moved, "provider_id": a["provider_id"], "patient_id": a["patient_id"], "status": status, "start_time": a["start_time"],
            "channel": "Offline" if a["mode"] == "offline" else "Online",
            "program": "MH" if a["program"] == "mental_health" else "SH", "untagged": int(a["program"] is None),
            "dt": start.date(), "hr": start.hour, "dow": start.isoweekday() % 7, "wk": start.date() - dt.timedelta(days=start.weekday()),
            "touched": "n" if letter in "rx" and a["updated_at"] > a["start_time"] else letter,
            "released": letter if in_time or letter == "c" else "n",
            "late": int(in_time and _whole(a["start_time"], 3600) - _whole(moved, 3600) < 24),
            "bucket8": 0 if minutes < 0 else 1 if lead == 0 and minutes < 120 else 2 + _step(lead, 0, 1, 3, 7, 14),
            "bucket7": _step(lead, 0, 1, 2, 4, 7, 14), "notice": 1 + _step(notice, 0, 1, 2, 4, 7),
            "lead_d": min(max(lead, 0), 15), "lead_grp": "same" if lead == 0 else "near" if lead <= 3 else "far",
            "made_hr": made.hour, "same_day": int(lead == 0),
            "is_first": a["patient_id"] and int(a["created_at"] <= first[a["patient_id"]] + dt.timedelta(minutes=1)),
        }
        for p in providers:
            for t in types:
                if p["id"] == a["provider_id"] and t["id"] == a["type_id"]:
                    found.append(row | {"name": p["name"], "typ": "SC" if t["code"] == "SC" else "RPT"})
    return found


def _count(rows: list[dict], keys: str, where=lambda r: True) -> Counter:
    counts = Counter(tuple(r[k] for k in ("provider_id", *keys.split())) for r in rows if where(r))
    return Counter((*key, n) for key, n in counts.items())


def _capped(rows: list[dict], key: str) -> Counter:
    """Per provider: how many values of ``key`` occur once, twice, three times, more often; and in how many rows."""
    each, total = Counter((r["provider_id"], r[key]) for r in rows), Counter()
    for (provider, _), n in each.items():
        total[provider, min(n, 4), "values"] += 1
        total[provider, min(n, 4), "rows"] += n
    return Counter((p, b, n, total[p, b, "rows"]) for (p, b, what), n in total.items() if what == "values")


def expected_bookings(folder: str) -> dict[str, Counter]:
    rows = plain_bookings(folder, PHYSICIAN, 60)
    return {
        "lead_time_cohorts": _count(rows, "name typ channel program bucket8 touched"),
        "demand_by_hour": _count(rows, "hr touched"),
        "demand_by_weekday": _count(rows, "dow touched"),
        "booking_creation_hour": _count(rows, "made_hr same_day"),
        "lead_day_histogram": _count(rows, "lead_d touched"),
        "lead_by_hour": _count(rows, "hr lead_grp touched"),
        "lead_by_channel_week": _count(rows, "channel wk lead_grp touched"),
        "slot_competition": Counter(r[:3] for r in _capped(rows, "start_time").elements()),
        "serial_reschedulers": _capped([r for r in rows if r["status"] == "RESCHEDULED"], "patient_id"),
    }


def expected_risks(folder: str, role: str) -> dict[str, Counter]:
    rows = plain_bookings(folder, role, 90)
    if role == THERAPIST:
        return {
            "therapy_risk_cohorts": _count(rows, "name channel program bucket7 released late"),
            "therapy_reschedule_matrix": _count(rows, "channel program bucket7 notice", lambda r: r["released"] == "r"),
        }
    return {
        "risk_cohorts": _count(rows, "name typ channel program bucket7 released late"),
        "risk_by_weekday": _count(rows, "dow released"),
        "risk_by_hour": _count(rows, "hr released"),
        "reschedule_matrix": _count(rows, "typ channel program bucket7 notice", lambda r: r["released"] == "r"),
    }


@pytest.mark.parametrize("folder", FOLDERS)
def test_counts_equal_a_plain_loop(spark, folder):
    t = load_tables(spark, _folder(folder))
    together = booking.counted_together(t, Config()) | risk.counted_together(t, Config()) | risk.counted_together(t, Config(), THERAPIST)
    expected = expected_bookings(folder) | expected_risks(folder, PHYSICIAN) | expected_risks(folder, THERAPIST)
    assert set(together) == set(expected) and all(expected.values())
    for name, want in expected.items():
        alone = getattr(jobs, name)(spark, _folder(folder))
        assert spark_rows(alone)[1] == want, name
        assert spark_rows(together[name].select(*alone.columns))[1] == want, name


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_and_first_bookings_equal_a_plain_loop(spark, folder):
    doctors, therapists = (plain_bookings(folder, role, 60) for role in (PHYSICIAN, THERAPIST))
    expected = {
        "doctor_daily_outcomes": _count(doctors, "dt typ channel program touched"),
        "therapist_daily_outcomes": _count(therapists, "dt channel program untagged released"),
        "therapist_untagged_outcomes": _count(therapists, "dt channel released", lambda r: r["untagged"]),
        "first_vs_returning": _count(doctors, "is_first lead_grp typ touched", lambda r: r["patient_id"] is not None),
    }
    for name, want in expected.items():
        assert want and spark_rows(getattr(jobs, name)(spark, _folder(folder)))[1] == want, name


@pytest.mark.parametrize("folder", FOLDERS)
def test_refills_and_rates_equal_a_plain_loop(spark, folder):
    rows = plain_bookings(folder, PHYSICIAN, 90)
    kept = [a for a in _rows(folder, "appointments") if a["deleted_at"] is None and a["status"] in ("COMPLETED", "MISSED")]
    created: dict[tuple, list] = {}
    for a in kept:
        created.setdefault((a["provider_id"], a["start_time"]), []).append(a["created_at"])
    refilled, lags = Counter(), Counter()
    released = [r for r in rows if r["status"] in ("RESCHEDULED", "CANCELLED")]
    for r in released:
        later = [c for c in created.get((r["provider_id"], r["start_time"]), []) if c > r["moved"]]
        refilled[tuple(r[k] for k in ("provider_id", "typ", "channel", "program", "bucket7"))] += bool(later)
        if later:
            lag = (min(later) - r["moved"]) // dt.timedelta(minutes=1)
            name = ("lt_1h", "h1_6", "h6_24", "d1_3", "d3plus")[_step(lag, 59, 359, 1439, 4319)]
            lags[r["provider_id"], r["typ"], r["bucket7"], name, "n"] += 1
            lags[r["provider_id"], r["typ"], r["bucket7"], name, "lag"] += lag
    want = Counter((*key[:5], key[5], refilled[key[:5]]) for key in _count(released, "typ channel program bucket7"))
    assert want and spark_rows(jobs.release_refill(spark, _folder(folder)))[1] == want
    want = Counter((*k[:4], n, lags[*k[:4], "lag"]) for k, n in lags.items() if k[4] == "n")
    assert spark_rows(jobs.refill_lag(spark, _folder(folder)))[1] == want

    rates = jobs.cohort_risk_rates(spark, _folder(folder))
    assert rates.agg({"released": "sum"}).first()[0] == len(released)


def test_fill_curve_and_dictionary_equal_a_plain_loop(spark):
    rows = plain_bookings("odd", PHYSICIAN, 60)
    total = Counter(r["provider_id"] for r in rows)
    want = {(p, d): sum(r["provider_id"] == p and r["lead_d"] >= d for r in rows) / n for p, n in total.items() for d in range(16)}
    found = {(r["provider_id"], r["d"]): r["share"] for r in jobs.fill_curve(spark, _folder("odd")).collect()}
    assert found == pytest.approx(want)
    labels = {(r["provider_id"], r["idx"], r["label"]) for r in jobs.provider_dictionary(spark, _folder("odd")).collect()}
    names = {(r["provider_id"], r["name"] or str(r["provider_id"])) for r in rows}
    order = {p: i for i, p in enumerate(sorted(total))}
    assert {(p, order[p], name) for p, name in names} <= labels and {i for _, i, _ in labels} == set(order.values())


def test_bundles_hold_every_row_of_their_counts(spark, tmp_path):
    for bundle, role in (("overbooking_bundle", PHYSICIAN), ("therapy_booking_bundle", THERAPIST)):
        counts = {r["report"]: r["rows"] for r in getattr(jobs, bundle)(spark, _folder("sf0.001"), out=str(tmp_path)).collect()}
        want = {name: sum(rows.values()) for name, rows in expected_risks("sf0.001", role).items()}
        assert {name: counts[name] for name in want} == want


def test_an_early_release_edited_later_depends_on_the_rule(spark):
    early = at(5, day=DAY - dt.timedelta(days=1))
    rows = [
        booked(1, at(5), "RESCHEDULED", rescheduled_at=early),  # edited an hour after its start
        booked(2, at(5), "CANCELLED", updated_at=early),
        booked(3, at(5), "CANCELLED"),
    ]
    t = table_set(spark, providers=PROVIDERS, consult_types=TYPES, appointments=rows)
    touched = {r["outcome"]: r["n"] for r in booking.demand_by_hour(t, Config()).collect()}
    released = {(r["outcome"], r["late"]): r["n"] for r in risk.risk_cohorts(t, Config()).collect()}
    # From 5:00 to 5:00 on the next day are 24 hours: not late.
    assert (touched, released) == ({"n": 2, "x": 1}, {("r", 0): 1, ("x", 0): 1, ("n", 0): 1})


def test_the_next_kept_booking_is_carried_back(spark):
    from slotlens.operators.lifecycle import next_kept

    moved = [at(1), at(2), at(3)]
    gone = [booked(i, at(9), "CANCELLED", updated_at=m) for i, m in enumerate(moved)]
    kept = [booked(10 + i, at(9), s, created_at=c) for i, (s, c) in enumerate([("COMPLETED", at(2)), ("MISSED", at(2, 30)), ("SCHEDULED", at(4))])]
    t = table_set(spark, appointments=gone + kept)
    released = t.appointments.where("status = 'CANCELLED'").selectExpr("id", "provider_id", "start_time", "updated_at AS moved")
    assert {r["id"]: r["_first"] for r in next_kept(released, t.appointments).collect()} == {0: at(2), 1: at(2, 30), 2: None}
