"""Build small clinic table sets from a few hand-written rows."""

from __future__ import annotations

from slotlens.sources.schemas import SCHEMAS, TABLE_NAMES
from slotlens.sources.tables import TableSet, load_tables


def table_set(spark, **rows: list[dict]) -> TableSet:
    """A TableSet whose tables hold the given rows (dicts by column); others are empty."""
    frames = {}
    for name in TABLE_NAMES:
        schema = SCHEMAS[name]
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows.get(name, [])]
        frames[name] = spark.createDataFrame(data, schema)
    return load_tables(spark, frames)


def tile_loop(rows: list[tuple], key=lambda r: r[0], start=lambda r: r[1], end=lambda r: r[2], order=None):
    """Plain-Python sweep over small lists, used to check ``greedy_tile``."""
    order = order or (lambda r: (start(r),))
    out, last = [], {}
    for r in sorted(rows, key=lambda r: (key(r), order(r))):
        k = key(r)
        if k not in last or start(r) >= last[k]:
            out.append(r)
            last[k] = end(r)
    return out
