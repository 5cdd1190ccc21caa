"""Reports published together share their common steps instead of repeating them."""

from __future__ import annotations

import os

from slotlens.config import Config
from slotlens.plans import booking, publishing, therapy
from slotlens.sources.tables import load_tables
from tests.compare import spark_rows


def _tables(spark, copies: int = 1):
    t = load_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    return t if copies == 1 else t.replace(appointments=t.appointments.unionByName(t.appointments))


def _scans(df, column: str) -> int:
    """How often the plan reads a file table that has the column."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return sum("Relation [" in line and f"{column}#" in line for line in plan.splitlines())


def test_a_snapshot_builds_each_common_step_once(spark, monkeypatch):
    built = []
    steps = ((therapy, "therapy_slot_candidates"), (therapy, "therapist_program"), (booking, "therapist_daily_outcomes"))
    for module, name in steps:
        def counted(*args, plan=getattr(module, name), name=name):
            built.append(name)
            return plan(*args)

        monkeypatch.setattr(module, name, counted)
    assert len(publishing.all_reports(_tables(spark), Config())) == 44
    assert sorted(built) == sorted(name for _, name in steps)


def test_shared_steps_give_the_same_rows(spark):
    t, cfg = _tables(spark, copies=2), Config()
    shared = therapy.materialized_candidates(t, cfg), therapy.therapist_program(t, cfg)
    assert spark_rows(therapy.therapist_slot_utilization(t, cfg, *shared)) == spark_rows(therapy.therapist_slot_utilization(t, cfg))
    daily = booking.therapist_daily_outcomes(t, cfg)
    assert spark_rows(booking.therapist_untagged_outcomes(t, cfg, daily)) == spark_rows(booking.therapist_untagged_outcomes(t, cfg))


def test_a_bundle_looks_its_providers_up_once(spark, monkeypatch):
    written = {}
    monkeypatch.setattr(publishing, "_write", lambda t, cfg, out, name, reports: written.update(reports) or t.providers.select("name", "id").toDF("report", "rows"))
    publishing.booking_analysis_bundle(_tables(spark), Config(), "unused")
    assert len(written) == 14
    assert _scans(written["demand_by_hour"], "is_therapist") == 0 and _scans(written["provider_dictionary"], "is_therapist") == 0
