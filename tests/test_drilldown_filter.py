"""Drill-downs narrowed to a provider list return exactly those providers' rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from slotlens import jobs


def test_provider_filter_narrows_every_drilldown(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    busiest = [r["provider_id"] for r in jobs.week_appointments(spark, source)
               .groupBy("provider_id").count().orderBy(F.desc("count"), "provider_id").limit(2).collect()]
    for name in ("provider_lookup", "provider_configs", "day_slot_supply", "day_preferred_windows",
                 "day_appointment_mix", "week_appointments", "week_slot_supply", "week_locations"):
        everyone = getattr(jobs, name)(spark, source)
        narrowed = getattr(jobs, name)(spark, source, providers=busiest)
        want = everyone.where(F.col("provider_id").isin(busiest))
        assert narrowed.exceptAll(want).count() == 0 and want.exceptAll(narrowed).count() == 0, name
