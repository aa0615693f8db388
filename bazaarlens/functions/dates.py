"""Report periods.

A report period names a first and a last day.  The page that runs the reports
adds one day to the last day and the database compares inclusively, so an
order at exactly midnight after the last day still counts.  Order dates are
the site's wall-clock time (timestamps without zone), compared as such.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FORMAT = "%Y-%m-%d"


def parse_day(value: str | dt.date | None, name: str = "date") -> dt.date | None:
    """Parse 'YYYY-MM-DD' (or a date); None or blank means no value.

    An unparsable text raises ``ValueError`` rather than silently becoming an
    epoch date.
    """
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value).strip()
    if not text:
        return None
    try:
        return dt.datetime.strptime(text, DAY_FORMAT).date()
    except ValueError as exc:
        raise ValueError(f"{name} {value!r} is not a YYYY-MM-DD date") from exc


def _ntz(moment: dt.datetime) -> Column:
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


@dataclass(frozen=True)
class Period:
    """An inclusive range of days; ``Period()`` means the whole history."""

    start: dt.date | None = None
    end: dt.date | None = None

    @classmethod
    def of(cls, start: str | dt.date | None = None, end: str | dt.date | None = None) -> "Period":
        return cls(parse_day(start, "start"), parse_day(end, "end"))

    @property
    def unbounded(self) -> bool:
        return self.start is None and self.end is None

    @property
    def lower(self) -> dt.datetime | None:
        """First instant of the period (start day, 00:00)."""
        if self.start is None:
            return None
        return dt.datetime.combine(self.start, dt.time())

    @property
    def upper(self) -> dt.datetime | None:
        """Last instant counted, inclusive: 00:00 of the day after the end day."""
        if self.end is None:
            return None
        return dt.datetime.combine(self.end + dt.timedelta(days=1), dt.time())

    def contains(self, ts: Column | str) -> Column:
        """Predicate on a wall-clock timestamp column; NULL dates fail."""
        ts = F.col(ts) if isinstance(ts, str) else ts
        cond = F.lit(True)
        if self.unbounded:
            return cond
        cond = ts.isNotNull()
        if self.lower is not None:
            cond = cond & (ts >= _ntz(self.lower))
        if self.upper is not None:
            cond = cond & (ts <= _ntz(self.upper))
        return cond

    def label(self) -> str:
        first = self.start.strftime(DAY_FORMAT) if self.start else "all"
        last = self.end.strftime(DAY_FORMAT) if self.end else "all"
        return f"{first}_to_{last}"


def month_start(day: dt.date) -> dt.date:
    return day.replace(day=1)


def parse_month(value: str | dt.date, name: str = "month") -> dt.date:
    """Parse 'YYYY-MM' (or 'YYYY-MM-DD', or a date) to the month's first day."""
    if isinstance(value, dt.date):
        return month_start(value)
    text = str(value).strip()
    for fmt in ("%Y-%m", DAY_FORMAT):
        try:
            return month_start(dt.datetime.strptime(text, fmt).date())
        except ValueError:
            continue
    raise ValueError(f"{name} {value!r} is not a YYYY-MM month")
