"""Run one report and write its rows as Parquet.

    python -m slotlens.cli doctor_slot_utilization /data/clinic/ /data/reports/dsu/ --as-of 2024-05-05
    spark-submit --py-files slotlens.zip slotlens/cli.py doctor_slot_utilization \\
        s3://bucket/clinic/ s3://bucket/reports/dsu/ --as-of 2024-05-05

SOURCE is a folder of ``<table>.parquet``; OUT must not exist yet, so a
rerun never overwrites a published result. Publishing jobs (bundles,
drill-downs, snapshots, refresh) write their own versioned folders and are
run through ``slotlens.jobs`` directly.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from slotlens import jobs
from slotlens.config import Config
from slotlens.session import build_session


def report_names() -> list[str]:
    """Reports that take (spark, source, config) and return rows to write."""
    names = []
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != jobs.__name__:
            continue
        if set(inspect.signature(fn).parameters) == {"spark", "source", "config"}:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> str:
    parser = argparse.ArgumentParser(prog="slotlens", description="Run one slotlens report and write it as Parquet.")
    parser.add_argument("report", choices=report_names())
    parser.add_argument("source", help="folder holding <table>.parquet for the clinic tables")
    parser.add_argument("out", help="folder to write the report to; must not exist")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, default=Config().as_of, help="reporting date")
    args = parser.parse_args(argv)
    spark = build_session(app=f"slotlens-{args.report}")
    df = getattr(jobs, args.report)(spark, args.source, Config(as_of=args.as_of))
    df.write.mode("errorifexists").parquet(args.out)
    return args.out


if __name__ == "__main__":
    main()
