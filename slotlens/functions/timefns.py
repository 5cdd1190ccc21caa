"""Time helpers on zone-less UTC timestamps.

All helpers are plain Column expressions, so they stay inside whole-stage
code generation. Local time is a fixed offset from UTC. Differences in minutes
or hours count *boundaries crossed* (10:59:59 to 11:00:00 is one minute), the
way warehouse ``DATEDIFF`` does; they are computed from exact epoch
microseconds with floor division, so negative spans are exact too.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}



def ntz(value: dt.datetime) -> Column:
    """A zone-less timestamp literal (built from text, so no session zone applies)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


_EPOCH = dt.datetime(1970, 1, 1)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Session zone names under which zone-less values pass through the session zone unchanged.
UTC_ZONES = frozenset({"UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00", "UCT", "Etc/UCT", "Zulu", "Universal"})


def _session_in_utc() -> bool:
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    return spark is not None and spark.conf.get("spark.sql.session.timeZone") in UTC_ZONES


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a timestamp_ntz, independent of the session zone.

    A timestamp difference is one compact expression, but Spark evaluates it
    through the session zone; that is exact only when the session runs in
    UTC (as ``build_session`` sets it). In any other session the value is
    built from the timestamp's own date and clock fields, so wall-clock times
    on daylight-saving days come out right too. The session zone is read when
    the plan is built, which is also when Spark fixes it into the plan.
    """
    t = col(ts)
    if _session_in_utc():
        return F.timestamp_diff("MICROSECOND", ntz(_EPOCH), t)
    days = F.datediff(t.cast("date"), F.lit(_EPOCH.date().isoformat()).cast("date")).cast("long")
    seconds = days * 86_400 + F.hour(t) * 3_600 + F.minute(t) * 60
    fraction = (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("long")
    return seconds * 1_000_000 + fraction


def floor_div(x: Column, m: int) -> Column:
    """Exact floor division of a long by a positive constant."""
    return F.call_function("div", x - F.pmod(x, F.lit(m)), F.lit(m))


def epoch_units(ts: str | Column, unit: str) -> Column:
    """Whole units since the epoch, floored: the unit boundary at or before ts."""
    return floor_div(epoch_micros(ts), MICROS[unit])


def boundary_diff(unit: str, a: str | Column, b: str | Column) -> Column:
    """Unit boundaries crossed from a to b (negative when b is before a)."""
    return epoch_units(b, unit) - epoch_units(a, unit)


def local(ts: str | Column, offset_minutes: int) -> Column:
    """Clinic-local wall clock: UTC plus a fixed offset."""
    return col(ts) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(offset_minutes), F.lit(0))


def local_date(ts: str | Column, offset_minutes: int) -> Column:
    return local(ts, offset_minutes).cast("date")


def local_day_diff(a: str | Column, b: str | Column, offset_minutes: int) -> Column:
    """Local calendar days from a to b."""
    return F.datediff(local_date(b, offset_minutes), local_date(a, offset_minutes))


def local_hour(ts: str | Column, offset_minutes: int) -> Column:
    return F.hour(local(ts, offset_minutes))


def local_dow(ts: str | Column, offset_minutes: int) -> Column:
    """Local weekday, 0 = Sunday through 6 = Saturday."""
    return F.dayofweek(local_date(ts, offset_minutes)) - 1


def week_start(ts: str | Column, offset_minutes: int) -> Column:
    """Monday on or before the local date."""
    return F.trunc(local_date(ts, offset_minutes), "week")


def utc_of_local_midnight(day: dt.date, offset_minutes: int) -> dt.datetime:
    """The UTC instant at which a local calendar day begins."""
    return dt.datetime.combine(day, dt.time()) - dt.timedelta(minutes=offset_minutes)


def since_local_day(ts: str | Column, day: dt.date, offset_minutes: int) -> Column:
    """Local time of ts is at or after local midnight of ``day``.

    Written as the raw column against a shifted literal so the predicate is
    pushed into the Parquet scan.
    """
    return col(ts) >= ntz(utc_of_local_midnight(day, offset_minutes))


def on_local_dates(ts: str | Column, first: dt.date, last: dt.date, offset_minutes: int) -> Column:
    """Local date of ts lies in [first, last], as a half-open UTC range (pushable)."""
    lo = utc_of_local_midnight(first, offset_minutes)
    hi = utc_of_local_midnight(last + dt.timedelta(days=1), offset_minutes)
    return (col(ts) >= ntz(lo)) & (col(ts) < ntz(hi))


def clamp(x: Column, lo: int, hi: int) -> Column:
    return F.least(F.greatest(x, F.lit(lo)), F.lit(hi))


def overlap_minutes(a_start: Column, a_end: Column, b_start: Column, b_end: Column) -> Column:
    """Minute boundaries from the later start to the earlier end, floored at 0."""
    return F.greatest(boundary_diff("minute", F.greatest(a_start, b_start), F.least(a_end, b_end)), F.lit(0))


def clock_text(ts: str | Column) -> Column:
    """The time of day as HH:MM."""
    return F.date_format(ts, "HH:mm")
