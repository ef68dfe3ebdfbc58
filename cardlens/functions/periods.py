"""Moments, look-back periods and time buckets, all in UTC.

Look-back bounds ("the last day before as_of") are computed once on the
driver from the parameters, so the filter compares ``txn_time`` with a
literal and reaches the Parquet scan. Months and years are calendar steps;
a day that does not exist becomes the month's last day.
"""

from __future__ import annotations

import calendar
import math
import re
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIODS = ("minute", "hour", "day", "month", "year")

_FIXED_MICROS = {
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
    "week": 7 * 86_400_000_000,
}


def parse_moment(value: str | datetime) -> datetime:
    """A UTC moment from a datetime or an ISO-like text; naive means UTC."""
    if isinstance(value, datetime):
        dt = value
    elif isinstance(value, str):
        text = value.strip().replace("T", " ")
        if text.endswith("Z"):
            text = text[:-1]
        dt = datetime.fromisoformat(text)
    else:
        raise ValueError(f"not a moment: {value!r}")
    if dt.tzinfo is not None:
        dt = dt.astimezone(timezone.utc).replace(tzinfo=None)
    return dt


def moment_lit(value: str | datetime) -> Column:
    """A timestamp literal for a UTC moment, independent of the session zone."""
    dt = parse_moment(value)
    return F.lit(dt.strftime("%Y-%m-%d %H:%M:%S.%f") + "Z").cast("timestamp")


def add_months(dt: datetime, months: int) -> datetime:
    """Calendar month step; a missing day becomes the month's last day."""
    index = dt.year * 12 + (dt.month - 1) + months
    year, month = divmod(index, 12)
    day = min(dt.day, calendar.monthrange(year, month + 1)[1])
    return dt.replace(year=year, month=month + 1, day=day)


def period_start(as_of: str | datetime, period: str) -> datetime:
    """``as_of`` minus one period: minute, hour, day, or calendar month or year."""
    dt = parse_moment(as_of)
    if period == "minute":
        return dt - timedelta(minutes=1)
    if period == "hour":
        return dt - timedelta(hours=1)
    if period == "day":
        return dt - timedelta(days=1)
    if period == "month":
        return add_months(dt, -1)
    if period == "year":
        return add_months(dt, -12)
    raise ValueError(f"period must be one of {PERIODS}, got {period!r}")


def span_start(as_of: str | datetime, span: str) -> datetime:
    """``as_of`` minus a span: a whole number and m (minutes), h (hours), d (24 hours) or y (calendar years)."""
    found = re.fullmatch(r"([0-9]+)([mhdy])", span)
    if not found:
        raise ValueError(f"a span is a whole number followed by m, h, d or y, got {span!r}")
    dt, count = parse_moment(as_of), int(found[1])
    if found[2] == "y":
        return add_months(dt, -12 * count)
    return dt - count * {"m": timedelta(minutes=1), "h": timedelta(hours=1), "d": timedelta(days=1)}[found[2]]


def in_last(period: str, as_of: str | datetime, time_col: str = "txn_time") -> Column:
    """``time_col >= as_of - period``; no upper bound, so later rows match."""
    return F.col(time_col) >= moment_lit(period_start(as_of, period))


def between_moments(start, end, time_col: str = "txn_time") -> Column:
    """Inclusive time range; either bound may be None."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(time_col) >= moment_lit(start))
    if end is not None:
        cond = cond & (F.col(time_col) <= moment_lit(end))
    return cond


def time_bounds(df, start=None, end=None, start_inclusive: bool = True, end_inclusive: bool = True,
                time_col: str = "txn_time", date_col: str = "txn_date") -> Column:
    """Time range predicate for ``df``; either bound may be None.

    When the frame carries the UTC date partition key (``txn_date``), the
    matching date bounds are added too: a timestamp filter alone cannot
    prune date partitions, a date filter can.
    """
    t = F.col(time_col)
    cond = F.lit(True)
    s = parse_moment(start) if start is not None else None
    e = parse_moment(end) if end is not None else None
    if s is not None:
        cond = cond & ((t >= moment_lit(s)) if start_inclusive else (t > moment_lit(s)))
    if e is not None:
        cond = cond & ((t <= moment_lit(e)) if end_inclusive else (t < moment_lit(e)))
    if time_col == "txn_time" and date_col in df.columns:
        if s is not None:
            cond = cond & (F.col(date_col) >= F.lit(s.date()))
        if e is not None:
            cond = cond & (F.col(date_col) <= F.lit(e.date()))
    return cond


@dataclass(frozen=True)
class Gap:
    """A bucket width: ``n`` fixed units, or ``n`` calendar months."""

    n: int
    unit: str

    @property
    def is_calendar(self) -> bool:
        return self.unit in ("month", "year")

    @property
    def micros(self) -> int:
        return self.n * _FIXED_MICROS[self.unit]

    @property
    def months(self) -> int:
        return self.n * (12 if self.unit == "year" else 1)


_GAP_RE = re.compile(r"^\s*(\d+)?\s*([a-zA-Z]+?)s?\s*$")


def parse_gap(gap: str | Gap) -> Gap:
    """'1 hour', '30 minutes', '1 month', '1y' style widths, 1 second to years."""
    if isinstance(gap, Gap):
        return gap
    m = _GAP_RE.match(gap)
    if not m:
        raise ValueError(f"bad gap {gap!r}")
    n = int(m.group(1) or 1)
    unit = m.group(2).lower()
    unit = {"s": "second", "sec": "second", "m": "minute", "min": "minute", "h": "hour",
            "d": "day", "w": "week", "mo": "month", "y": "year"}.get(unit, unit)
    if n <= 0 or (unit not in _FIXED_MICROS and unit not in ("month", "year")):
        raise ValueError(f"bad gap {gap!r}")
    return Gap(n, unit)


def clock_bucket(gap: str | Gap, time_col: str = "txn_time") -> Column:
    """Clock-aligned bucket start.

    Fixed gaps start at multiples of the gap since 1970-01-01 00:00 UTC;
    month and year gaps at calendar month or year starts in UTC.
    """
    g = parse_gap(gap)
    t = F.col(time_col)
    if not g.is_calendar:
        us = F.unix_micros(t)
        return F.timestamp_micros(F.floor(us / F.lit(g.micros)).cast("long") * F.lit(g.micros))
    index = (F.year(t) - F.lit(1970)) * F.lit(12) + F.month(t) - F.lit(1)
    start = F.floor(index / F.lit(g.months)).cast("long") * F.lit(g.months)
    return F.make_timestamp(
        (F.floor(start / F.lit(12)) + F.lit(1970)).cast("int"),
        (F.pmod(start, F.lit(12)) + F.lit(1)).cast("int"),
        F.lit(1), F.lit(0), F.lit(0), F.lit(0).cast("decimal(8,6)"),
    )


def range_bucket_count(start, end, gap: str | Gap) -> int:
    """Number of buckets ``start + i*gap`` that begin before ``end``."""
    s, e, g = parse_moment(start), parse_moment(end), parse_gap(gap)
    if e <= s:
        return 0
    if not g.is_calendar:
        span = (e - s) // timedelta(microseconds=1)
        return math.ceil(span / g.micros)
    months = (e.year - s.year) * 12 + (e.month - s.month)
    n = max(months // g.months - 1, 0)
    while add_months(s, n * g.months) < e:
        n += 1
    return n


def range_bucket_index(start, gap: str | Gap, time_col: str = "txn_time") -> Column:
    """Index i of the bucket [start + i*gap, start + (i+1)*gap) holding the time."""
    s, g = parse_moment(start), parse_gap(gap)
    t = F.col(time_col)
    if not g.is_calendar:
        offset = F.unix_micros(t) - F.lit(int((s - datetime(1970, 1, 1)) // timedelta(microseconds=1)))
        return F.floor(offset / F.lit(g.micros)).cast("long")
    months = (F.year(t) - F.lit(s.year)) * F.lit(12) + (F.month(t) - F.lit(s.month))
    guess = F.floor(months / F.lit(g.months)).cast("long")
    guess_start = F.timestamp_add("MONTH", (guess * F.lit(g.months)).cast("int"), moment_lit(s))
    return F.when(t < guess_start, guess - F.lit(1)).otherwise(guess)


def range_bucket_start(start, gap: str | Gap, index: str | Column = "i") -> Column:
    """Start of bucket ``index`` of a range-aligned histogram."""
    s, g = parse_moment(start), parse_gap(gap)
    idx = F.col(index) if isinstance(index, str) else index
    if not g.is_calendar:
        return F.timestamp_micros(
            F.lit(int((s - datetime(1970, 1, 1)) // timedelta(microseconds=1))) + idx * F.lit(g.micros))
    return F.timestamp_add("MONTH", (idx * F.lit(g.months)).cast("int"), moment_lit(s))
