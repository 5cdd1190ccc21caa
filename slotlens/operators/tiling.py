"""Greedy non-overlapping tiling.

Per key, visit intervals in rank order (start first) and keep one when it is
the first or starts at or after the end of the last *kept* interval. The
answer depends on earlier decisions, so a lag or running-max filter is wrong.

The sweep decomposes exactly into *islands*: an interval whose start is not
covered by any earlier-ranked interval of its key resets the sweep, because
everything before it has ended. So:

1. Rows are grouped by key and fixed-width time bin of their start. A row is
   an island head when its start is at or after the latest end among the
   earlier-ranked rows of its bin (a running window) and of all earlier bins
   of its key (a prefix over per-bin maxima, one row per bin).
2. Islands are numbered by counting heads the same way: a running count in
   the bin plus a prefix sum over per-bin head counts.
3. Islands of up to FOLD_ROWS rows are folded in rank order, remembering the last
   kept end.
4. In a longer island every interval is linked to the one that would follow it,
   the first that starts at or after its end. What the island's first interval
   reaches over these links is kept. Links are doubled each round, so a chain of
   a million intervals takes some twenty rounds.

No step gathers a whole key or a long island: windows see one key's slice of one
bin, and links are joined on single intervals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotlens.functions.timefns import MICROS, epoch_micros, floor_div
from slotlens.operators.intervals import time_bin
from slotlens.operators.lifecycle import cut_lineage

FOLD_ROWS = 1_000


def number_islands(df: DataFrame, keys: list[str], start: str, end: str, rank: Column, bin_minutes: int) -> DataFrame:
    """Add ``_rank``, ``_su``/``_eu`` (epoch micros) and ``_island``, numbered from 1 per key in rank order."""
    base = df.select(
        "*",
        rank.alias("_rank"),
        time_bin(start, bin_minutes).alias("_bin"),
        epoch_micros(start).alias("_su"),
        epoch_micros(end).alias("_eu"),
    )
    before = Window.partitionBy(*keys).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    ends = base.groupBy(*keys, "_bin").agg(F.max("_eu").alias("_bmax"))
    ends = ends.select(*keys, "_bin", F.max("_bmax").over(before).alias("_pmax"))

    earlier = Window.partitionBy(*keys, "_bin").orderBy("_rank").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(*keys, "_bin").orderBy("_rank").rowsBetween(Window.unboundedPreceding, 0)
    x = base.join(ends, [*keys, "_bin"])
    cover = F.greatest(F.max("_eu").over(earlier), F.col("_pmax"))
    x = x.withColumn("_head", F.when(cover.isNull() | (F.col("_su") >= cover), 1).otherwise(0))
    x = x.withColumn("_local", F.sum("_head").over(upto))

    heads = x.groupBy(*keys, "_bin").agg(F.sum("_head").alias("_nb"))
    heads = heads.select(*keys, "_bin", F.coalesce(F.sum("_nb").over(before), F.lit(0)).alias("_prior"))
    out = x.join(heads, [*keys, "_bin"])
    return out.withColumn("_island", F.col("_prior") + F.col("_local")).drop(
        "_bin", "_pmax", "_head", "_local", "_prior"
    )


def _fold(rows: DataFrame, island: list[str], cols: list[str]) -> DataFrame:
    """Kept rows of islands short enough to be held as one array each."""
    item = F.struct("_rank", "_su", "_eu", F.struct(*cols).alias("_row"))
    arrays = rows.groupBy(*island).agg(F.array_sort(F.collect_list(item)).alias("_all"))
    none = F.struct(F.lit(None).cast("long").alias("end"), F.slice("_all", 1, 0).alias("kept"))

    def visit(state: Column, x: Column) -> Column:
        keep = state["end"].isNull() | (x["_su"] >= state["end"])
        return F.when(keep, F.struct(x["_eu"].alias("end"), F.array_append(state["kept"], x).alias("kept"))).otherwise(state)

    kept = arrays.select(F.explode(F.aggregate("_all", none, visit)["kept"]).alias("_one"))
    return kept.select("_one._row.*")


def _linked(rows: DataFrame, island: list[str], bin_minutes: int) -> DataFrame:
    """Add ``_at``, the row's place in its island from 0, and ``_to``, the place of the interval that may follow it.

    That is the number of intervals that start before this one ends. Starts
    and ends are counted in order of time, per bin and over all earlier bins.
    """
    ident = [*island, "_rank"]
    starts = rows.select(*ident, F.col("_su").alias("_t"), F.lit(1).alias("_start"))
    ends = rows.select(*ident, F.col("_eu").alias("_t"), F.lit(0).alias("_start"))
    both = starts.unionByName(ends).withColumn("_bin", floor_div(F.col("_t"), bin_minutes * MICROS["minute"]))
    so_far = Window.partitionBy(*island, "_bin").orderBy("_t", "_start", "_rank").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*island).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    totals = both.groupBy(*island, "_bin").agg(F.sum("_start").alias("_n"))
    totals = totals.select(*island, "_bin", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    counted = both.withColumn("_n", F.sum("_start").over(so_far)).join(totals, [*island, "_bin"])
    places = counted.groupBy(*ident).agg(
        F.max(F.when(F.col("_start") == 1, F.col("_before") + F.col("_n") - 1)).alias("_at"),
        F.max(F.when(F.col("_start") == 0, F.col("_before") + F.col("_n"))).alias("_to"),
    )
    # An interval that ends where it starts, or before, is followed by the next one.
    return rows.join(places, ident).withColumn("_to", F.greatest("_to", F.col("_at") + 1))


def _reach(rows: DataFrame, island: list[str], cols: list[str], bin_minutes: int) -> DataFrame:
    """Kept rows of long islands: those that the first interval reaches over doubled links."""
    spark = rows.sparkSession
    linked = cut_lineage(spark, _linked(rows, island, bin_minutes))
    place = [*island, "_at"]
    links = linked.select(*place, "_to")
    reached = linked.where(F.col("_at") == 0).select(*place)
    while True:
        ahead = reached.join(links, place).select(*island, F.col("_to").alias("_at"))
        reached = cut_lineage(spark, reached.unionByName(ahead))
        onward = links.select(*island, F.col("_at").alias("_to"), F.col("_to").alias("_next"))
        links = links.join(onward, [*island, "_to"]).select(*place, F.col("_next").alias("_to"))
        links = cut_lineage(spark, links)
        if links.isEmpty():
            return linked.join(reached, place, "left_semi").select(*cols)


def greedy_tile(
    df: DataFrame,
    keys: list[str],
    start: str,
    end: str,
    tiebreak: list[Column],
    bin_minutes: int = 24 * 60,
) -> DataFrame:
    """Rows of ``df`` kept by the greedy sweep, with all their columns.

    ``tiebreak`` orders intervals sharing a start (ascending); together with
    the start it must be unique within a key.
    """
    cols = df.columns
    rank = F.struct(F.col(start).alias("_s"), *[t.alias(f"_t{i}") for i, t in enumerate(tiebreak)])
    island = [*keys, "_island"]
    numbered = cut_lineage(df.sparkSession, number_islands(df, keys, start, end, rank, bin_minutes))
    long = numbered.groupBy(*island).count().where(F.col("count") > FOLD_ROWS).select(*island)
    if long.isEmpty():
        return _fold(numbered, island, cols)
    long = cut_lineage(df.sparkSession, long)
    short = _fold(numbered.join(long, island, "left_anti"), island, cols)
    return short.unionByName(_reach(numbered.join(long, island, "left_semi"), island, cols, bin_minutes))
