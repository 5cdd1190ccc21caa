"""Laws that tie reports together, on the regular and the odd tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from slotlens import jobs

FOLDERS = ["sf0.01", "odd"]


def _path(folder: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def _total(df, col="n", where=None):
    if where is not None:
        df = df.where(where)
    return df.agg(F.coalesce(F.sum(col), F.lit(0))).first()[0]


@pytest.mark.parametrize("folder", FOLDERS)
def test_doctor_utilization_net_within_gross_within_slots(spark, folder):
    df = jobs.doctor_slot_utilization(spark, _path(folder))
    bad = df.where(
        (F.col("sc_off_net_slots") > F.col("sc_off_gross_slots"))
        | (F.col("sc_on_net_slots") > F.col("sc_on_gross_slots"))
        | (F.col("sc_off_gross_slots") + F.col("sc_on_gross_slots") > F.col("sc_slots"))
        | (F.col("fu_net_slots") > F.col("fu_gross_slots"))
        | (F.col("fu_gross_slots") > F.col("fu_slots"))
    )
    assert df.count() > 0 and bad.count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_therapy_audit_reconciles(spark, folder):
    audit = jobs.therapy_tiling_audit(spark, _path(folder))
    bad = audit.where(
        (F.col("candidates") != F.col("kept") + F.col("dropped"))
        | (F.col("kept") != F.col("available") + F.col("shrunk"))
        | (F.col("appointments") != F.col("credited") + F.col("unmatched") + F.col("in_shrunk"))
    )
    assert audit.count() > 0 and bad.count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_therapist_rates_bounded(spark, folder):
    rates = jobs.utilization_rates(spark, _path(folder))
    bad = rates.where(
        (F.col("net_off_rate") > F.col("gross_off_rate")) | (F.col("net_on_rate") > F.col("gross_on_rate"))
        | (F.col("offered") != F.col("available") + F.col("shrunk"))
    )
    assert bad.count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_booking_totals_agree(spark, folder):
    p = _path(folder)
    totals = {name: _total(getattr(jobs, name)(spark, p)) for name in (
        "lead_time_cohorts", "demand_by_hour", "demand_by_weekday", "booking_creation_hour",
        "lead_day_histogram", "lead_by_hour", "lead_by_channel_week", "doctor_daily_outcomes")}
    assert len(set(totals.values())) == 1, totals


@pytest.mark.parametrize("folder", FOLDERS)
def test_risk_totals_agree(spark, folder):
    p = _path(folder)
    cohorts = jobs.risk_cohorts(spark, p)
    assert _total(cohorts) == _total(jobs.risk_by_weekday(spark, p)) == _total(jobs.risk_by_hour(spark, p))
    assert _total(jobs.reschedule_matrix(spark, p)) == _total(cohorts, where=F.col("outcome") == "r")
    therapy = jobs.therapy_risk_cohorts(spark, p)
    assert _total(jobs.therapy_reschedule_matrix(spark, p)) == _total(therapy, where=F.col("outcome") == "r")
    rr = jobs.release_refill(spark, p)
    assert rr.where(F.col("refilled") > F.col("released")).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_shrinkage_within_block_minutes(spark, folder):
    p = _path(folder)
    blocks = jobs.doctor_block_minutes(spark, p).select("provider_id", "dt", F.col("mins").alias("block"))
    shrink = jobs.doctor_shrinkage(spark, p)
    joined = shrink.join(blocks, ["provider_id", "dt"], "left")
    assert joined.where(F.col("block").isNull() | (F.col("mins") > F.col("block"))).count() == 0


def test_results_do_not_depend_on_partitioning(spark):
    p = _path("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(tuple(r) for r in jobs.tile_therapy_slots(spark, p).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = sorted(tuple(r) for r in jobs.tile_therapy_slots(spark, p).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


@pytest.mark.parametrize("folder", FOLDERS)
def test_hours_utilization_is_booked_over_net(spark, folder):
    df = jobs.hours_utilization(spark, _path(folder))
    bad = df.where(
        (F.col("net_mins") != F.col("block_mins") - F.col("shrink_mins"))
        | ((F.col("net_mins") > 0) & (F.abs(F.col("utilization") - F.col("booked_mins") / F.col("net_mins")) > 1e-9))
    )
    assert df.count() > 0 and bad.count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_tiled_slots_never_overlap_and_retile_unchanged(spark, folder):
    from pyspark.sql import Window

    from slotlens.config import Config
    from slotlens.plans.therapy import tile_candidates

    kept = jobs.tile_therapy_slots(spark, _path(folder))
    prev_end = F.lag("slot_end").over(Window.partitionBy("provider_id").orderBy("slot_start"))
    assert kept.count() > 0
    assert kept.select(prev_end.alias("prev"), "slot_start").where(F.col("prev") > F.col("slot_start")).count() == 0
    again = tile_candidates(kept, Config())
    assert kept.exceptAll(again).count() == 0 and again.exceptAll(kept).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_fill_curve_starts_at_one_and_never_rises(spark, folder):
    from pyspark.sql import Window

    curve = jobs.fill_curve(spark, _path(folder))
    prev = F.lag("share").over(Window.partitionBy("provider_id").orderBy("d"))
    assert curve.count() > 0
    assert curve.where((F.col("d") == 0) & (F.col("share") != 1.0)).count() == 0
    assert curve.select(prev.alias("prev"), "share").where(F.col("share") > F.col("prev")).count() == 0
    assert curve.groupBy("provider_id").count().where(F.col("count") != 16).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_cohort_rates_are_shares(spark, folder):
    rates = jobs.cohort_risk_rates(spark, _path(folder))
    outside = (
        (F.col("no_show_rate") < 0) | (F.col("no_show_rate") > 1)
        | (F.col("late_rate") < 0) | (F.col("late_rate") > 1)
        | (F.col("refill_rate") < 0) | (F.col("refill_rate") > 1)
        | (F.col("refill_rate").isNull() != (F.col("released") == 0))
    )
    assert rates.count() > 0 and rates.where(outside).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_reschedule_chain_laws(spark, folder):
    p = _path(folder)
    chains = jobs.reschedule_chains(spark, p)
    links = jobs.successor_links(spark, p)
    assert chains.count() > 0
    assert chains.where((F.col("hops") < 1) | (F.col("last_id") == F.col("appt_id"))).count() == 0
    starts_as_successors = chains.join(links.select(F.col("successor_id").alias("appt_id")), "appt_id", "left_semi")
    assert starts_as_successors.count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_refill_and_first_booking_laws(spark, folder):
    p = _path(folder)
    refills = jobs.refill_flags(spark, p)
    assert refills.count() > 0
    assert refills.where(
        (F.col("refilled_kept") > F.col("refilled_any")) | ((F.col("refilled_any") == 1) != (F.col("n_later") > 0))
    ).count() == 0
    firsts = jobs.first_booking_flags(spark, p)
    per_patient = firsts.groupBy("patient_id").agg(F.max("is_first").alias("has_first"))
    assert firsts.where(F.col("patient_id").isNull()).count() == 0
    assert per_patient.where(F.col("has_first") != 1).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_untagged_outcomes_are_the_untagged_subset(spark, folder):
    p = _path(folder)
    daily = jobs.therapist_daily_outcomes(spark, p).where(F.col("untagged") == 1).drop("program", "untagged")
    untagged = jobs.therapist_untagged_outcomes(spark, p)
    cols = untagged.columns
    assert untagged.count() > 0
    assert untagged.exceptAll(daily.select(*cols)).count() == 0 and daily.select(*cols).exceptAll(untagged).count() == 0
