"""Reports published together come from one input version, and show when they were published."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from slotlens import jobs
from slotlens.config import Config
from slotlens.plans.events import event_hour_split, event_interval_tiling
from slotlens.plans.publishing import sorted_lines
from slotlens.sources import snapshot
from slotlens.sources.files import InputChanged, RecordedFiles
from tests.compare import spark_rows


def _folder(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_files_that_change_are_noticed(spark, tmp_path):
    path = f"{tmp_path}/t.parquet"
    spark.range(5).write.parquet(path)
    files = RecordedFiles(spark, {"t": path})
    assert {r["table_name"] for r in files.now().collect()} == {"t"}
    files.check()
    spark.range(1).write.mode("append").parquet(path)
    with pytest.raises(InputChanged):
        files.check()


def test_a_snapshot_of_changed_input_is_not_published(spark, tmp_path):
    path, root = f"{tmp_path}/t.parquet", f"{tmp_path}/out"
    spark.range(5).write.parquet(path)
    files = RecordedFiles(spark, {"t": path})
    report = {"r": spark.read.parquet(path)}
    snapshot.write_snapshot(spark, report, root, "s", dt.date(2024, 5, 5), files.version, files.check)
    spark.range(1).write.mode("append").parquet(path)
    with pytest.raises(InputChanged):
        snapshot.write_snapshot(spark, report, root, "s", dt.date(2024, 5, 5), files.version, files.check)
    assert snapshot.latest_run(spark, root, "s")[0] == 0


def test_bundles_copy_no_input_and_state_when_they_were_published(spark, tmp_path):
    out = str(tmp_path)
    jobs.therapy_booking_bundle(spark, _folder("odd"), out=out)
    assert {p.name for p in Path(out).iterdir()} == {"therapy_booking_bundle"}
    stamps = {r["published"] for r in snapshot.read_manifest(spark, out, "therapy_booking_bundle").collect()}
    local = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) + dt.timedelta(minutes=330)
    assert len(stamps) == 1 and abs(dt.datetime.strptime(stamps.pop(), "%Y-%m-%d %H:%M") - local) < dt.timedelta(minutes=10)


def test_lines_are_sorted_and_ties_share_a_place(spark):
    rows = [("b", 1, dt.datetime(2024, 5, 5, 7, 5)), (None, 2, None), ("é\n\"", 3, None), ("b", 4, None), ("B", None, None)]
    df = spark.createDataFrame(rows, "k string, n long, t timestamp_ntz").repartition(4)
    found = sorted((r["pos"], json.loads(r["line"])) for r in sorted_lines(df, ("k",)).collect())
    assert found[0] == (0, ["B", None, None])
    assert sorted(found[1:3], key=lambda f: f[1][1]) == [(1, ["b", 1, "07:05"]), (1, ["b", 4, None])]
    assert found[3:] == [(3, ["é\n\"", 3, None]), (4, [None, 2, None])]


def test_dashboard_files_hold_the_reports_in_order(spark, tmp_path):
    out = str(tmp_path)
    found = jobs.dashboard_files(spark, _folder("odd"), out=out)
    lines = {}
    for r in sorted(found.collect(), key=lambda r: (r["report"], r["pos"], r["line"])):
        lines.setdefault(r["report"], []).append(r["line"])
    assert set(lines) == {"doctor_slot_utilization", "therapist_slot_utilization", "day_preferred_windows"}
    run = snapshot.latest_run(spark, out, "dashboard_files")[1]
    for name, want in lines.items():
        files = sorted(Path(f"{out}/dashboard_files/run={run}/{name}").glob("part-*"))
        assert [line for f in files for line in f.read_text().splitlines()] == want
    report = jobs.doctor_slot_utilization(spark, _folder("odd"))
    rows = [[str(v) if isinstance(v, dt.date) else v for v in r] for r in report.collect()]
    assert sorted(map(json.dumps, rows)) == sorted(json.dumps(json.loads(line)) for line in lines["doctor_slot_utilization"])
    assert all(re.fullmatch(r"\d\d:\d\d", json.loads(line)[2]) for line in lines["day_preferred_windows"])


def test_streaming_counts_follow_the_reporting_date(spark, tmp_path):
    later = Config(dt.date(2024, 5, 20))
    for config in (Config(), later):
        got = jobs.streaming_daily_outcomes(spark, _folder("odd"), config, out=str(tmp_path))
        want = jobs.doctor_daily_outcomes(spark, _folder("odd"), config)
        assert spark_rows(got)[1] == spark_rows(want.select(*got.columns))[1]


def test_events_without_a_finite_length_are_left_out(spark):
    rows = [(i, 1, dt.datetime(2024, 5, 5, 10), v) for i, v in enumerate([math.nan, math.inf, -1.0, None, 30.0])]
    events = spark.createDataFrame(rows, "event_id long, user_id long, ts timestamp_ntz, value double")
    assert [r["event_id"] for r in event_interval_tiling(events).collect()] == [4]
    assert event_hour_split(events).select(F.sum("minutes")).first()[0] == 30.0
