"""Publishing, loading and streaming: round trips and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from slotlens import jobs
from slotlens.sources import snapshot
from slotlens.sources.tables import SchemaMismatch, load_tables
from tests.compare import spark_rows


def _fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=prefix)


def test_publish_if_changed_publishes_only_changes(spark):
    root = _fresh("publish-")
    old = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "k long, v string")
    first = snapshot.publish_if_changed(spark, old, root, "r", dt.date(2024, 5, 5)).first()
    assert (first["added"], first["removed"], first["published"]) == (3, 0, True)
    again = snapshot.publish_if_changed(spark, old, root, "r", dt.date(2024, 5, 5)).first()
    assert (again["added"], again["removed"], again["published"]) == (0, 0, False)
    assert snapshot.latest_run(spark, root, "r")[0] == 0

    new = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k long, v string")
    changed = snapshot.publish_if_changed(spark, new, root, "r", dt.date(2024, 5, 6)).first()
    assert (changed["added"], changed["removed"], changed["published"]) == (1, 1, True)
    assert snapshot.latest_run(spark, root, "r")[0] == 1
    assert sorted(tuple(r) for r in snapshot.read_report(spark, root, "r", "r").collect()) == [
        (1, "a"), (2, "b"), (3, "c")
    ]


def test_only_buckets_with_changes_are_compared(spark):
    root, day = _fresh("digests-"), dt.date(2024, 5, 5)
    kind = "k long, v string, w string, tags array<string>"
    rows = [(i % 900, f"v{i % 7}", None if i % 5 else "w", [None, "x"] if i % 3 else None) for i in range(3000)]
    # A null that moves to the next column, one copy less of a repeated row, and a new row.
    edited = [(5000, "new", None, []), *rows[1:]]
    edited[10] = (edited[10][0], None, edited[10][1], edited[10][3])
    old, new = spark.createDataFrame(rows, kind), spark.createDataFrame(edited, kind)
    digests = [snapshot.bucket_digests(snapshot.in_buckets(df, df.columns), df.columns) for df in (old, new, old.orderBy("v"))]
    assert 1 <= len(snapshot.changed_buckets(*digests[:2])) <= 4
    assert snapshot.changed_buckets(digests[0], digests[2]) == []
    sides = {r["side"]: r["count"] for r in snapshot.snapshot_diff(old, new).groupBy("side").count().collect()}

    snapshot.publish_if_changed(spark, old, root, "r", day)
    found = snapshot.publish_if_changed(spark, new, root, "r", day).first()
    assert (found["added"], found["removed"], found["published"]) == (sides["added"], sides["removed"], True)
    assert snapshot.snapshot_diff(new, snapshot.read_report(spark, root, "r", "r")).isEmpty()


def test_versions_without_digests_are_compared_whole(spark):
    root, day = _fresh("plain-"), dt.date(2024, 5, 5)
    old = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    snapshot.write_snapshot(spark, {"r": old}, root, "r", day)
    assert not snapshot.publish_if_changed(spark, old, root, "r", day).first()["published"]
    found = snapshot.publish_if_changed(spark, old.where("k = 1"), root, "r", day).first()
    assert (found["added"], found["removed"], found["published"]) == (0, 1, True)


def test_failed_snapshot_leaves_previous_version(spark):
    root = _fresh("snap-")
    good = spark.createDataFrame([(1,)], "k long")
    snapshot.write_snapshot(spark, {"a": good}, root, "s", dt.date(2024, 5, 5))
    bad = good.select(F.when(F.col("k") == 1, F.raise_error(F.lit("stopped midway"))).alias("k"))
    with pytest.raises(Exception):
        snapshot.write_snapshot(spark, {"a": good, "b": bad}, root, "s", dt.date(2024, 5, 6))
    assert snapshot.latest_run(spark, root, "s")[0] == 0
    assert snapshot.read_manifest(spark, root, "s").count() == 1


def test_snapshot_diff_round_trip(spark):
    old = spark.createDataFrame([(1,), (1,), (2,)], "k long")
    new = spark.createDataFrame([(1,), (3,), (3,)], "k long")
    d = snapshot.snapshot_diff(old, new)
    added = d.where("side = 'added'").drop("side")
    removed = d.where("side = 'removed'").drop("side")
    rebuilt = old.unionByName(added).exceptAll(removed)
    assert sorted(r["k"] for r in rebuilt.collect()) == [1, 3, 3]


def test_load_rejects_retyped_column(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    frames = {name: df for name, df in load_tables(spark, folder).frames.items()}
    frames["providers"] = frames["providers"].withColumn("is_physician", F.col("is_physician").cast("string"))
    with pytest.raises(SchemaMismatch):
        load_tables(spark, frames)
    frames["providers"] = frames["providers"].drop("is_physician")
    with pytest.raises(SchemaMismatch):
        load_tables(spark, frames)


def test_load_clinic_tables_counts_every_row(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    got = {r["table_name"]: r["rows"] for r in jobs.load_clinic_tables(spark, folder, out=_fresh("stage-")).collect()}
    assert got["appointments"] == spark.read.parquet(f"{folder}/appointments.parquet").count()
    assert len(got) == 9


@pytest.mark.parametrize(
    "stream,batch", [("streaming_daily_outcomes", "doctor_daily_outcomes"), ("streaming_risk_cohorts", "risk_cohorts")]
)
def test_streaming_restart_neither_loses_nor_double_counts(spark, stream, batch):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    stream_dir = os.path.join(_fresh("stream-in-"), "appointments")
    out = _fresh("stream-out-")
    run = getattr(jobs, stream)
    appts = spark.read.parquet(f"{folder}/appointments.parquet")
    first, second = appts.randomSplit([0.5, 0.5], seed=3)
    first.repartition(3).write.parquet(stream_dir)
    run(spark, folder, stream_source=stream_dir, out=out, max_files_per_trigger=1)
    # Later arrivals, including rows of days already counted.
    second.repartition(2).write.mode("append").parquet(stream_dir)
    got = run(spark, folder, stream_source=stream_dir, out=out)
    want = getattr(jobs, batch)(spark, folder)
    assert spark_rows(got)[1] == spark_rows(want.select(*got.columns))[1]
    # A rerun with nothing new changes nothing.
    again = run(spark, folder, stream_source=stream_dir, out=out)
    assert spark_rows(again)[1] == spark_rows(got)[1]


def test_hourly_refresh_rerun_publishes_nothing_new(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    out = _fresh("refresh-")
    first = sorted(tuple(r) for r in jobs.hourly_refresh(spark, folder, out=out).collect())
    versions = [snapshot.latest_run(spark, out, n)[0] for n in ("doctor_slot_utilization", "therapist_slot_utilization")]
    second = sorted(tuple(r) for r in jobs.hourly_refresh(spark, folder, out=out).collect())
    assert first == second
    assert versions == [snapshot.latest_run(spark, out, n)[0] for n in ("doctor_slot_utilization",
                                                                      "therapist_slot_utilization")]


def test_day_drilldown_writes_one_document_per_provider(spark):
    import json

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    out = _fresh("day-drill-")
    counts = {r["report"]: r["rows"] for r in jobs.day_drilldown(spark, folder, out=out).collect()}
    assert set(counts) == {"provider_lookup", "provider_configs", "day_slot_supply", "day_preferred_windows",
                           "day_appointment_mix"}
    docs = snapshot.read_report(spark, out, "day_drilldown", "documents").collect()
    providers = set()
    for name in counts:
        providers |= {r["provider_id"] for r in snapshot.read_report(spark, out, "day_drilldown", name).collect()}
    assert {d["provider_id"] for d in docs} == providers and len(docs) == len(providers)
    rows_in_docs = {}
    for d in docs:
        assert set(json.loads(d["doc"])) == set(counts)
        for report, rows in json.loads(d["doc"]).items():
            rows_in_docs[report] = rows_in_docs.get(report, 0) + len(rows)
    assert rows_in_docs == counts


def test_booking_bundle_encodes_providers_through_its_dictionary(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    out = _fresh("booking-bundle-")
    counts = {r["report"]: r["rows"] for r in jobs.booking_analysis_bundle(spark, folder, out=out).collect()}
    assert len(counts) == 13
    dictionary = snapshot.read_report(spark, out, "booking_analysis_bundle", "provider_dictionary")
    idx = sorted(r["idx"] for r in dictionary.collect())
    assert idx == list(range(len(idx)))
    for name, rows in counts.items():
        report = snapshot.read_report(spark, out, "booking_analysis_bundle", name)
        assert "provider_id" not in report.columns and "idx" in report.columns
        assert report.count() == rows
        assert report.join(dictionary, "idx", "left_anti").count() == 0, name


def test_risk_cohort_diff_rebuilds_the_later_report(spark):
    from slotlens.config import Config

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    diff = jobs.snapshot_diff(spark, folder)
    old = jobs.risk_cohorts(spark, folder)
    new = jobs.risk_cohorts(spark, folder, Config().with_as_of(dt.date(2024, 5, 12)))
    cols = old.columns
    added = diff.where("side = 'added'").select(*cols)
    removed = diff.where("side = 'removed'").select(*cols)
    assert diff.count() > 0
    rebuilt = old.unionByName(added).exceptAll(removed)
    assert rebuilt.exceptAll(new).count() == 0 and new.exceptAll(rebuilt).count() == 0
