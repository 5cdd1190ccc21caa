"""Joining facts to dimension tables.

A dimension is broadcast only when the table it came from is proven small:
its row count (taken once, from Parquet footers) is within
``Config.broadcast_row_limit`` and that count times the estimated width of
the projected columns is within ``Config.broadcast_max_bytes``. Larger
dimensions are joined with a shuffle; adaptive execution may still turn that
into a broadcast at run time when the filtered side proves small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlens.config import Config
from slotlens.sources.tables import TableSet


# Estimated bytes per value by type; strings and nested values are counted generously.
TYPE_WIDTHS = {
    "boolean": 1, "byte": 1, "short": 2, "integer": 4, "date": 4, "float": 4,
    "long": 8, "double": 8, "timestamp": 8, "timestamp_ntz": 8, "string": 64,
}
OTHER_WIDTH = 128


def estimated_bytes(df: DataFrame, rows: int) -> int:
    """Generous size of ``rows`` rows of ``df`` from its column types."""
    width = sum(TYPE_WIDTHS.get(f.dataType.typeName(), OTHER_WIDTH) for f in df.schema.fields)
    return rows * width


def sized(t: TableSet, name: str, df: DataFrame, cfg: Config) -> DataFrame:
    """Mark ``df`` (derived from table ``name``) for broadcast if the table is proven small."""
    rows = t.rows(name)
    if rows <= cfg.broadcast_row_limit and estimated_bytes(df, rows) <= cfg.broadcast_max_bytes:
        return F.broadcast(df)
    return df
