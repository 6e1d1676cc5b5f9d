"""Calendar helpers: the exchange-local date of a vendor bar and lookback windows.

A vendor bar date is a string such as ``2024-03-05 00:00:00+09:00``: midnight
at the exchange, with the exchange's offset. The trading day is the calendar
date written at its start. Parsing it as an instant would move it to another
day in most session time zones, so the date is read from the text and the
result never depends on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import calendar
import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lookback periods the vendor accepts.
PERIODS = ["1d", "5d", "1mo", "3mo", "6mo", "1y", "2y", "5y"]

_PERIOD = re.compile(r"^(\d+)(d|mo|y)$")


def local_date(bar_date: Column | str) -> Column:
    """The calendar date at the start of a vendor bar date string; NULL if absent or unreadable."""
    c = F.col(bar_date) if isinstance(bar_date, str) else bar_date
    return F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(c) / 86400).cast("int"))


def parse_period(period: str) -> tuple[int, str]:
    """Split a lookback such as '5d', '1mo' or '2y' into (count, unit); raise on anything else."""
    if period not in PERIODS:
        raise ValueError(f"unsupported lookback period {period!r}; expected one of {', '.join(PERIODS)}")
    m = _PERIOD.match(period)
    assert m is not None
    return int(m.group(1)), m.group(2)


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic that clamps to the end of a shorter month."""
    total = day.year * 12 + (day.month - 1) + months
    year, month = divmod(total, 12)
    last = calendar.monthrange(year, month + 1)[1]
    return dt.date(year, month + 1, min(day.day, last))


def period_start(period: str, as_of: dt.date) -> dt.date | None:
    """Exclusive lower bound of a month or year lookback ending at as_of; None for day lookbacks."""
    n, unit = parse_period(period)
    if unit == "d":
        return None
    months = n if unit == "mo" else 12 * n
    return add_months(as_of, -months)


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)
