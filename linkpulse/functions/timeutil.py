"""Time arithmetic on instants, done in integer microseconds."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
    "week": 604_800_000_000,
}


def duration_micros(text: str | dt.timedelta) -> int:
    """'5 minutes', '24 hours', '1 minute' or a timedelta, in microseconds."""
    if isinstance(text, dt.timedelta):
        return int(round(text.total_seconds() * 1_000_000))
    m = re.fullmatch(r"\s*(\d+)\s*([a-z]+?)s?\s*", text.lower())
    if not m or m.group(2) not in _UNITS:
        raise ValueError(f"unsupported duration: {text!r}")
    return int(m.group(1)) * _UNITS[m.group(2)]


def to_instant(value: dt.datetime | str) -> dt.datetime:
    """An aware UTC datetime from a datetime or ISO-8601 text.

    Values without a zone are read as UTC, whatever the session or machine
    time zone is.
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.strip())
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def instant_literal(value: dt.datetime | str) -> Column:
    """A timestamp literal for an instant (zone-less values are UTC)."""
    return F.lit(to_instant(value)).cast("timestamp")


def as_of_literal(as_of: dt.datetime | str | None) -> Column:
    """A timestamp literal for ``as_of``; None means the moment this is called.

    The time is fixed once on the driver, so every row and every stage of a
    job sees the same instant. Zone-less values are UTC.
    """
    if as_of is None:
        as_of = dt.datetime.now(dt.timezone.utc)
    return instant_literal(as_of)


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
