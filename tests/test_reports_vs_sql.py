"""Every report with a SQL restatement returns the same rows as DuckDB,
on the regular tables and on the small tables with nulls, repeats and
repeated keys."""

from __future__ import annotations

import os

import pytest

from slotlens import jobs
from slotlens.plans.restatements import RESTATED_SQL, restated_sql
from tests.compare import assert_same, duckdb_rows, spark_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("report", sorted(RESTATED_SQL))
def test_report_matches_sql(spark, report, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = getattr(jobs, report)(spark, path)
    cols, got = spark_rows(df)
    want = duckdb_rows(restated_sql(report), path, cols)
    assert sum(got.values()) > 0, "empty result would make the check vacuous"
    assert_same(got, want, f"{report}@{folder}")
