"""Idle roster time against a minute-by-minute count, and changes of the week drill-down, on made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

from pyspark.sql import functions as F

from slotlens import jobs
from slotlens.config import Config
from slotlens.plans.idle import roster_idle_time
from slotlens.plans.publishing import week_drilldown_changes, week_rows
from slotlens.sources.snapshot import snapshot_diff
from slotlens.sources.tables import load_prior_tables, load_tables
from tests.builders import table_set

CFG = Config()
SHIFT = dt.timedelta(minutes=CFG.utc_offset_minutes)
FIRST, LAST = dt.datetime(2024, 3, 6), dt.datetime(2024, 5, 5)  # local time


def _minutes_by_hand(blocks, bookings):
    """Each whole local minute of the range is offered, withdrawn, used or idle."""

    def minutes(rows):
        out = set()
        for r in rows:
            at = max(r["start_time"] + SHIFT, FIRST)
            while at < min(r["end_time"] + SHIFT, LAST):
                out.add((r["provider_id"], at))
                at += dt.timedelta(minutes=1)
        return out

    offered = minutes(b for b in blocks if b["is_bookable"] and not b["deleted_at"])
    closed = minutes(b for b in blocks if not b["is_bookable"] and not b["deleted_at"])
    booked = minutes(a for a in bookings if a["status"] in ("COMPLETED", "MISSED"))
    want = {}
    for provider, at in offered:
        row = want.setdefault((provider, at.isoweekday() % 7, at.hour), [0, 0, 0, 0])
        row[0] += 1
        row[1 if (provider, at) in closed else 2 if (provider, at) in booked else 3] += 1
    return want


def test_idle_time_matches_a_count_of_minutes(spark):
    rng = random.Random(4)
    begin = [dt.datetime(2024, 3, 5, 12), dt.datetime(2024, 4, 10, 12), dt.datetime(2024, 5, 4, 10)]

    def span(longest):
        start = rng.choice(begin) + dt.timedelta(minutes=rng.randrange(900))
        return {"start_time": start, "end_time": start + dt.timedelta(minutes=rng.randrange(-20, longest))}

    blocks = [
        {"id": i, "provider_id": i % 2 + 1, "is_bookable": int(i % 3 > 0), "deleted_at": begin[0] if i % 11 == 0 else None, **span(400)}
        for i in range(60)
    ]
    blocks.append({"id": 99, "provider_id": 3, "is_bookable": 1, "deleted_at": None, **span(400)})  # not a physician
    early = dt.datetime(2024, 1, 1)
    bookings = [
        {"id": i, "provider_id": i % 2 + 1, "type_id": 1, "status": rng.choice(["COMPLETED", "MISSED", "CANCELLED", "SCHEDULED"]),
         "created_at": early, "updated_at": early, **span(60)}
        for i in range(80)
    ]
    bookings = [b for b in bookings if b["start_time"] + SHIFT >= FIRST]
    t = table_set(
        spark, appointment_blocks=blocks, appointments=bookings, consult_types=[{"id": 1, "code": "SC", "name": "Call"}],
        providers=[{"id": i, "name": f"P{i}", "is_physician": int(i < 3), "is_therapist": int(i == 3)} for i in (1, 2, 3)],
    )
    got = {(r.provider_id, r.dow, r.hr): [r.offered_min, r.withdrawn_min, r.used_min, r.idle_min]
           for r in roster_idle_time(t, CFG).collect()}
    want = _minutes_by_hand([b for b in blocks if b["provider_id"] < 3], bookings)
    assert want and got == want


def test_week_changes_lead_from_the_old_rows_to_the_new(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    tables = load_tables(spark, folder)
    before = load_prior_tables(spark, folder, tables)

    def bag(df):
        return Counter(tuple(r) for r in df.select(*sorted(df.columns)).collect())

    changes = jobs.provider_week_payload_diff(spark, folder)
    added = bag(changes.where("side = 'added'").drop("side"))
    removed = bag(changes.where("side = 'removed'").drop("side"))
    old, new = bag(week_rows(before, CFG)), bag(week_rows(tables, CFG))
    assert added == new - old and removed == old - new and added + removed
    assert week_drilldown_changes(tables, tables, CFG).count() == 0


def test_many_equal_rows_are_all_reported(spark):
    new = spark.range(25_001).select(F.lit("x").alias("a"))
    changes = snapshot_diff(new.limit(0), new)
    assert changes.groupBy("side", "a").count().collect() == [("added", "x", 25_001)]
