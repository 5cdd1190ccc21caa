"""The command line writes a report's rows as Parquet, once."""

from __future__ import annotations

import os
import tempfile

import pytest

from slotlens import cli, jobs
from tests.compare import spark_rows


def test_cli_writes_report(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "risk_cohorts")
    cli.main(["risk_cohorts", source, out, "--as-of", "2024-05-05"])
    written = spark.read.parquet(out)
    assert spark_rows(written)[1] == spark_rows(jobs.risk_cohorts(spark, source).select(*written.columns))[1]
    with pytest.raises(Exception):
        cli.main(["risk_cohorts", source, out])


def test_cli_lists_reports_not_publishers():
    names = cli.report_names()
    assert "doctor_slot_utilization" in names and "refill_lag" in names
    assert "publish_snapshot" not in names and "streaming_risk_cohorts" not in names
