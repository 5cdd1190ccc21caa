"""Row counts over several groupings of one table, from a single pass."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlens.session import checkpoint_root


def count_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per group, as ``n``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def count_all(df: DataFrame, groupings: Mapping[str, Sequence[str]]) -> dict[str, DataFrame]:
    """What ``count_by`` gives for each of the groupings, by their names.

    ``df`` is read once: grouping sets count all groupings together. The counts
    are written to the checkpoint folder, one folder per grouping, so each
    result reads its own rows only.
    """
    columns = list(dict.fromkeys(c for keys in groupings.values() for c in keys))
    sets = [[F.col(c) for c in keys] for keys in groupings.values()]
    counts = df.groupingSets(sets, *columns).agg(F.count(F.lit(1)).alias("n"), F.grouping_id().cast("long").alias("_set"))
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/counts-{uuid.uuid4().hex}"
    counts.write.partitionBy("_set").parquet(path)
    written = df.sparkSession.read.schema(counts.schema).parquet(path)

    def number(keys: Sequence[str]) -> int:
        # One bit per column, the last column's lowest; set when the column takes no part.
        return sum(1 << at for at, c in enumerate(reversed(columns)) if c not in keys)

    return {name: written.where(F.col("_set") == number(keys)).select(*keys, "n") for name, keys in groupings.items()}
