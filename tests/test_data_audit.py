"""Faults of roster slots, with and without a block or a provider."""

from __future__ import annotations

import datetime as dt
import io
import re
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from slotlens.config import Config
from slotlens.plans import audit
from tests.builders import table_set


def _at(hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, 4, hour, minute)


def _tables(spark):
    def slot(provider, block, start, shrunk, **more):
        return {"provider_id": provider, "block_id": block, "start_time": start, "end_time": start + dt.timedelta(minutes=30),
                "overlaps_non_bookable_block": shrunk, **more}

    return table_set(
        spark,
        providers=[{"id": 1}, {"id": 2}],
        appointment_blocks=[
            {"id": 10, "provider_id": 1, "start_time": _at(9), "end_time": _at(12), "is_bookable": 1},
            {"id": 11, "provider_id": 1, "start_time": _at(10), "end_time": _at(11), "is_bookable": 0},
            {"id": 12, "provider_id": 2, "start_time": _at(9), "end_time": _at(12), "is_bookable": 1, "deleted_at": _at(1)},
        ],
        roster_slots=[
            slot(1, 10, _at(9), 0),
            slot(1, 10, _at(9, 30), 1),  # wrong_shrunk: ends as the closed block starts
            slot(1, 10, _at(10, 30), 1),
            slot(1, 10, _at(10, 30), 1),  # repeated
            slot(1, 10, _at(11, 45), 0),  # outside_block
            slot(1, None, _at(10), 0),  # wrong_shrunk, and without a block
            slot(2, 10, _at(10), 0),  # another provider's closed block does not count
            slot(None, 10, _at(10), 0),  # nor does any without a provider
            slot(2, 12, _at(9), 0),  # dead_block
            slot(2, 99, _at(9), 0),  # orphan
        ],
    )


def test_faults_of_slots(spark):
    faults = audit.fault_counts(audit.faulty_rows(_tables(spark), Config())).where("table_name = 'roster_slots'")
    assert {r["fault"]: r["rows"] for r in faults.collect()} == {
        "wrong_shrunk": 2, "repeated": 1, "outside_block": 1, "dead_block": 1, "orphan": 1
    }


def test_whole_slots_are_shuffled_once(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        faulty = audit.faulty_rows(_tables(spark), Config()).where(F.col("table_name") == "roster_slots")
        with redirect_stdout(io.StringIO()) as plan:
            faulty.explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    exchanges = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue())
    assert sum("overlaps_other_booked_type" in columns for columns in exchanges) == 1
