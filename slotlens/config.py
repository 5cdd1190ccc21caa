"""Report parameters shared by every plan."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

# Reporting date used when a caller does not pass one.
DEFAULT_AS_OF = dt.date(2024, 5, 5)
# Forecasts look a week further: they start where the bookings of the reported weeks end.
FORECAST_AS_OF = DEFAULT_AS_OF + dt.timedelta(days=7)


@dataclass(frozen=True)
class Config:
    """Frozen parameters of one reporting run.

    Times in the tables are UTC; clinic-local time is UTC plus
    ``utc_offset_minutes``. Range lengths are counted back from local
    midnight of ``as_of`` and have no upper bound, so future bookings count.
    """

    as_of: dt.date = DEFAULT_AS_OF
    utc_offset_minutes: int = 330
    # Slot type ids: screening call, repeat consultation grid, therapy.
    sc_type_id: int = 1
    rpt_type_id: int = 2
    therapy_type_id: int = 5
    # The generic location that mirrors clinic slots.
    generic_location_id: int = 0
    # Consultation type codes of physician and therapist bookings.
    physician_codes: tuple[str, ...] = ("SC", "FU", "RR", "PQ")
    therapy_codes: tuple[str, ...] = ("TH",)
    # Statuses that end a booking and so enter the outcome reports.
    final_statuses: tuple[str, ...] = ("COMPLETED", "MISSED", "RESCHEDULED", "CANCELLED")
    # Trailing ranges.
    slot_months: int = 2
    hours_days: int = 60
    booking_days: int = 60
    risk_days: int = 90
    # Successor search tolerance around a move, in minutes (inclusive).
    successor_tolerance_minutes: int = 5
    # A booking made this close to the patient's first booking still counts as first.
    first_booking_grace_seconds: int = 60
    # Dimension tables are broadcast only within both bounds; larger ones are shuffled.
    broadcast_row_limit: int = 1_000_000
    broadcast_max_bytes: int = 64 * 1024 * 1024
    # Length of the shortest time bins used by the range joins, and of the tiling
    # windows, in minutes. Work for one key is split per bin, so a narrow bin keeps
    # even a very active provider's slice small; longer intervals use longer bins.
    range_bin_minutes: int = 60
    extra: dict = field(default_factory=dict, compare=False)

    def with_as_of(self, as_of: dt.date) -> "Config":
        return replace(self, as_of=as_of)

    # Range starts as local dates.
    @property
    def hours_start(self) -> dt.date:
        return self.as_of - dt.timedelta(days=self.hours_days)

    @property
    def booking_start(self) -> dt.date:
        return self.as_of - dt.timedelta(days=self.booking_days)

    @property
    def risk_start(self) -> dt.date:
        return self.as_of - dt.timedelta(days=self.risk_days)

    @property
    def slot_start(self) -> dt.date:
        return add_months(self.as_of, -self.slot_months)

    # The last full Monday-to-Sunday week before as_of, and its Thursday.
    @property
    def week_first(self) -> dt.date:
        monday = self.as_of - dt.timedelta(days=self.as_of.weekday())
        return monday - dt.timedelta(days=7)

    @property
    def week_last(self) -> dt.date:
        return self.week_first + dt.timedelta(days=6)

    @property
    def drilldown_day(self) -> dt.date:
        return self.week_first + dt.timedelta(days=3)


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month shift that clamps to the month's last day."""
    y, m = divmod(day.month - 1 + months, 12)
    year, month = day.year + y, m + 1
    for d in (day.day, 30, 29, 28):
        try:
            return dt.date(year, month, min(day.day, d))
        except ValueError:
            continue
    raise ValueError(day)
