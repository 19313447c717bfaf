"""Charging periods and report periods.

Posting uses business months in a local zone (``America/New_York`` by
default); reports cut periods in UTC unless told otherwise. Bounds are always
half-open ``[start, end)`` UTC instants.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

BUSINESS_ZONE = "America/New_York"

# date_trunc silently returns NULL for an unknown unit, so only these are accepted.
PERIOD_UNITS = ("hour", "day", "week", "month", "quarter", "year")


def check_unit(unit: str) -> str:
    u = unit.lower()
    if u not in PERIOD_UNITS:
        raise ValueError(f"unsupported period unit {unit!r}; use one of {PERIOD_UNITS}")
    return u


def as_timestamp(value) -> Column:
    """A UTC timestamp literal from a datetime, date or ISO text, or a Column as is."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return F.lit(value.isoformat(sep=" ")).cast("timestamp")
    if isinstance(value, dt.date):
        return F.lit(value.isoformat()).cast("timestamp")
    return F.to_timestamp(F.lit(str(value).replace("Z", "")))


def shift(ts: Column, unit: str, n: int) -> Column:
    """``ts`` moved by ``n`` whole units (calendar-aware for months, quarters, years)."""
    u = check_unit(unit)
    return F.timestamp_add(u.upper(), F.lit(n), ts)


def truncate(ts: Column, unit: str) -> Column:
    return F.date_trunc(check_unit(unit), ts)


def relative_bounds(today, unit: str = "month", after: int = -1, before: int = 0) -> tuple[Column, Column]:
    """``[trunc(today + after units), trunc(today + before units))`` in the session zone (UTC)."""
    t = as_timestamp(today)
    return truncate(shift(t, unit, after), unit), truncate(shift(t, unit, before), unit)


def previous_local_month(as_of, zone: str = BUSINESS_ZONE) -> tuple[Column, Column]:
    """Half-open UTC bounds of the local calendar month before the one holding ``as_of``.

    The month is subtracted in local time, then both ends go back to UTC, so
    daylight-saving shifts land on the right instant.
    """
    local = F.from_utc_timestamp(as_timestamp(as_of), zone)
    end_local = F.date_trunc("month", local)
    start_local = F.add_months(end_local, -1).cast("timestamp")
    return F.to_utc_timestamp(start_local, zone), F.to_utc_timestamp(end_local, zone)
