"""Interval operators: point-in-interval and overlap joins, hour splits and
capped overlap sums.

Range joins on a per-provider key alone are quadratic in the provider's rows.
Here time is cut into bins, and rows meet on (key, bin). Bins come in sizes, each
twice as long as the one before. An interval is filed under the smallest size
that is no shorter than itself, hence in two bins at most, whether it lasts ten
minutes or never ends. A point is looked up once for each size that the intervals
have, which a small aggregate over them finds out when the query runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlens.functions.timefns import MICROS, boundary_diff, col, epoch_micros, floor_div

OWN = -1  # stands for an interval's own size among the sizes that it is looked up in


def time_bin(ts: str | Column, bin_minutes: int) -> Column:
    return floor_div(epoch_micros(ts), bin_minutes * MICROS["minute"])


def _just_before(ts: Column) -> Column:
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(0.000001))


def _sized_bin(ts: str | Column, size: str | Column, bin_minutes: int) -> Column:
    """The bin that holds ``ts`` among those of 2 ** size times the shortest length."""
    return F.call_function("shiftright", time_bin(ts, bin_minutes), col(size))


def _size(start: str, end: str, bin_minutes: int) -> Column:
    """The smallest bin size no shorter than the span from start to end, in either order."""
    length = F.abs(epoch_micros(end) - epoch_micros(start)) / (bin_minutes * MICROS["minute"])
    return F.greatest(F.ceil(F.log2(length)), F.lit(0)).cast("int")


def _sizes_in_use(intervals: DataFrame, start: str, end: str, bin_minutes: int, *others: int) -> Column:
    """Every size among the intervals, and ``others``, as an array known at run time."""
    used = F.collect_set(_size(start, end, bin_minutes))
    return intervals.agg(F.concat(used, F.lit([*others]).cast("array<int>"))).scalar()


def _filed(df: DataFrame, start: str, end: str, bin_minutes: int) -> DataFrame:
    """Each half-open interval once per bin of its size that it touches; empty ones once, without a bin."""
    sized = df.withColumn("_size", _size(start, end, bin_minutes))
    bins = F.sequence(_sized_bin(start, "_size", bin_minutes), _sized_bin(_just_before(F.col(end)), "_size", bin_minutes))
    return sized.withColumn("_bin", F.explode_outer(F.when(F.col(end) > F.col(start), bins)))


def _looked_up(points: DataFrame, point: str, sizes: Column, bin_minutes: int) -> DataFrame:
    """Each point once per bin size, with its bin."""
    sized = points.withColumn("_psize", F.explode(sizes))
    return sized.withColumn("_pbin", _sized_bin(point, "_psize", bin_minutes))


def _rekeyed(df: DataFrame, keys: list[str]) -> DataFrame:
    """The table with its keys named apart, so that the other side's columns keep their names in a join."""
    return df.withColumnsRenamed({k: f"_key_{k}" for k in keys})


def _same(keys: list[str]) -> Column:
    return reduce(Column.__and__, [F.col(k) == F.col(f"_key_{k}") for k in keys])


def _contains(keys: list[str], point: str, start: str, end: str) -> Column:
    same_bin = (F.col("_size") == F.col("_psize")) & (F.col("_bin") == F.col("_pbin"))
    return _same(keys) & same_bin & (F.col(start) <= F.col(point)) & (F.col(point) < F.col(end))


def point_in_interval(
    points: DataFrame,
    intervals: DataFrame,
    keys: list[str],
    point: str,
    start: str,
    end: str,
    bin_minutes: int,
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Pairs with equal keys and ``start <= point < end``.

    ``how='left'`` keeps unmatched points with NULL interval columns. Column
    names other than the keys must not collide. ``like`` may name a table that is
    cheaper to read and has intervals (start, end) of every length found here.
    """
    sizes = _sizes_in_use(intervals if like is None else like, start, end, bin_minutes)
    iv = _rekeyed(_filed(intervals, start, end, bin_minutes).where(F.col("_bin").isNotNull()), keys)
    own, found = [c for c in points.columns if c not in keys], [c for c in intervals.columns if c not in keys]
    # What contains a point depends on its keys and time alone, so for a left join places are matched, then points.
    looked_up = points.select(*keys, point).distinct() if how == "left" else points
    pairs = _looked_up(looked_up, point, sizes, bin_minutes).join(iv, _contains(keys, point, start, end))
    if how == "left":
        pairs = points.join(pairs.select(*keys, point, *found), [*keys, point], "left")
    return pairs.select(*keys, *own, *found)


def intervals_with_points(
    intervals: DataFrame,
    points: DataFrame,
    keys: list[str],
    point: str,
    start: str,
    end: str,
    bin_minutes: int,
    like: DataFrame | None = None,
) -> DataFrame:
    """Every interval with each point of equal keys and ``start <= point < end``.

    The interval side is kept whole: an interval without points (or an empty
    one) appears with NULL point columns, possibly once per bin it touches,
    so callers aggregate per interval. Column names other than the keys must
    not collide. For ``like`` see point_in_interval.
    """
    sizes = _sizes_in_use(intervals if like is None else like, start, end, bin_minutes)
    iv = _filed(intervals, start, end, bin_minutes)
    p = _rekeyed(_looked_up(points, point, sizes, bin_minutes), keys)
    out = iv.join(p, _contains(keys, point, start, end), "left")
    return out.select(*intervals.columns, *[c for c in points.columns if c not in keys])


def _met(df: DataFrame, start: str, end: str, sizes: Column, own_side: int, bin_minutes: int) -> DataFrame:
    """Each interval once per bin of its own size, and per bin of each larger size that the other table uses.

    ``_side`` tells which table's size it is. At equal sizes the rows of table 0 count as the larger ones.
    """
    sized = df.withColumn("_own", _size(start, end, bin_minutes)).withColumn("_size", F.explode(sizes))
    larger = (F.col("_size") > F.col("_own")) if own_side == 0 else (F.col("_size") >= F.col("_own"))
    sized = sized.where((F.col("_size") == OWN) | larger).withColumn(
        "_side", F.when(F.col("_size") == OWN, own_side).otherwise(1 - own_side)
    )
    sized = sized.withColumn("_size", F.when(F.col("_size") == OWN, F.col("_own")).otherwise(F.col("_size")))
    low, high = (_sized_bin(f(F.col(start), F.col(end)), "_size", bin_minutes) for f in (F.least, F.greatest))
    return sized.withColumn("_bin", F.explode(F.sequence(low, high)))


def overlap_pairs(
    a: DataFrame,
    b: DataFrame,
    keys: list[str],
    a_start: str,
    a_end: str,
    b_start: str,
    b_end: str,
    bin_minutes: int,
) -> DataFrame:
    """Pairs with equal keys and ``b_start < a_end and b_end > a_start``, each once.

    Two intervals meet in the bins of the longer one's size, and count in the bin
    of the later start. Inverted intervals (end before start) are filed under the
    span between their two ends, and the pair predicate is applied as written.
    """
    ax = _met(a, a_start, a_end, _sizes_in_use(b, b_start, b_end, bin_minutes, OWN), 0, bin_minutes)
    bx = _met(b, b_start, b_end, _sizes_in_use(a, a_start, a_end, bin_minutes, OWN), 1, bin_minutes)
    at = ["_side", "_size", "_bin"]
    overlap = (F.col(b_start) < F.col(a_end)) & (F.col(b_end) > F.col(a_start))
    once = F.col("_bin") == _sized_bin(F.greatest(a_start, b_start), "_size", bin_minutes)
    pairs = ax.join(_rekeyed(bx.drop("_own"), [*keys, *at]), _same([*keys, *at]) & overlap & once)
    return pairs.select(*a.columns, *[c for c in b.columns if c not in keys])


def clipped_minutes(a_start: str | Column, a_end: str | Column, b_start: str | Column, b_end: str | Column) -> Column:
    """Minute boundaries from the later start to the earlier end, floored at 0."""
    return F.greatest(
        boundary_diff("minute", F.greatest(col(a_start), col(b_start)), F.least(col(a_end), col(b_end))), F.lit(0)
    )


def capped_overlap(
    blocks: DataFrame,
    blockers: DataFrame,
    keys: list[str],
    bin_minutes: int,
) -> DataFrame:
    """Per block: the sum of clipped overlaps with its blockers, capped at the block's length.

    Inputs carry ``keys`` plus ``start_time`` and ``end_time``; blocks also carry
    any extra columns, which are kept. Blocks without a blocker have no row.
    Overlapping blockers each count: this is a capped sum, not a union.
    """
    b = blockers.select(*keys, F.col("start_time").alias("_bs"), F.col("end_time").alias("_be"))
    pairs = overlap_pairs(blocks, b, keys, "start_time", "end_time", "_bs", "_be", bin_minutes)
    extra = [c for c in blocks.columns if c not in keys]
    per_block = pairs.groupBy(*keys, *extra).agg(
        F.sum(clipped_minutes("start_time", "end_time", "_bs", "_be")).alias("_ov")
    )
    own = boundary_diff("minute", "start_time", "end_time")
    return per_block.withColumn("mins", F.least(F.col("_ov"), own)).drop("_ov")


def split_by_hour(df: DataFrame, start: str, end: str, measure: str = "minutes") -> DataFrame:
    """Split each interval over the hours 0-23 of its start date.

    Adds ``hr`` and ``_lo``/``_hi`` (the clipped hour window) to each row.
    Only hours the interval touches before the midnight ending its start date
    are generated; time after that midnight is dropped. ``measure='minutes'``
    adds ``part`` as minute boundaries crossed; ``'micros'`` as exact microseconds.
    """
    day = F.col(start).cast("date").cast("timestamp_ntz")
    next_day = day + F.make_dt_interval(F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    last_instant = _just_before(F.least(F.col(end), next_day))
    hours = F.when(F.col(end) > F.col(start), F.sequence(F.hour(F.col(start)), F.hour(last_instant)))
    out = df.withColumn("hr", F.explode(hours))
    h_lo = day + F.make_dt_interval(F.lit(0), F.col("hr"), F.lit(0), F.lit(0))
    h_hi = h_lo + F.make_dt_interval(F.lit(0), F.lit(1), F.lit(0), F.lit(0))
    lo, hi = F.greatest(F.col(start), h_lo), F.least(F.col(end), h_hi)
    if measure == "minutes":
        part = F.greatest(boundary_diff("minute", lo, hi), F.lit(0))
    else:
        part = F.greatest(epoch_micros(hi) - epoch_micros(lo), F.lit(0))
    return out.withColumn("part", part)


def flag_in_window(
    points: DataFrame,
    windows: DataFrame,
    keys: list[str],
    point: str,
    start: str,
    end: str,
    bin_minutes: int,
    name: str = "in_win",
) -> DataFrame:
    """Add a 0/1 column: the point lies in some window ``start <= point < end``.

    Never multiplies rows: each place (keys and time) is looked up once, and the
    answer joined to its points. ``windows`` carry the keys plus ``start`` and
    ``end`` columns named differently from the points' columns.
    """
    windows = windows.select(*keys, start, end)
    inside = point_in_interval(points.select(*keys, point).distinct(), windows, keys, point, start, end, bin_minutes)
    inside = inside.select(*keys, point).distinct().withColumn(name, F.lit(1))
    return points.join(inside, [*keys, point], "left").select(*points.columns, F.coalesce(name, F.lit(0)).alias(name))
