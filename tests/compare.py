"""Helpers to compare Spark results with DuckDB restatements as multisets."""

from __future__ import annotations

import decimal
import json
from collections import Counter

from pathlib import Path

import duckdb


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else round(float(v), 9)
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return json.dumps(v, sort_keys=True)
    return v


def spark_rows(df) -> tuple[list[str], Counter]:
    cols = df.columns
    return cols, Counter(tuple(_norm(v) for v in r) for r in df.collect())


def duckdb_rows(sql: str, folder: str, cols: list[str]) -> Counter:
    """Rows of ``sql`` with every ``<table>.parquet`` of ``folder`` registered as a view."""
    con = duckdb.connect()
    for path in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    got = rel.columns
    missing = [c for c in cols if c not in got]
    assert not missing, f"SQL lacks columns {missing}"
    sel = ", ".join(f'"{c}"' for c in cols)
    rows = con.sql(f"SELECT {sel} FROM ({sql}) q").fetchall()
    con.close()
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(spark_counter: Counter, duck_counter: Counter, label: str) -> None:
    if spark_counter == duck_counter:
        return
    only_s = spark_counter - duck_counter
    only_d = duck_counter - spark_counter
    msg = [f"{label}: {sum(only_s.values())} rows only in Spark, {sum(only_d.values())} only in DuckDB"]
    for r in list(only_s)[:5]:
        msg.append(f"  spark : {r}")
    for r in list(only_d)[:5]:
        msg.append(f"  duckdb: {r}")
    raise AssertionError("\n".join(msg))
