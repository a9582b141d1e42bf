"""UTC calendar helpers that do not depend on the session time zone.

Dates and hours come from epoch seconds, so results are the same whatever
``spark.sql.session.timeZone`` a caller's session uses. Day filters are
literal timestamp ranges, which Parquet scans receive as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_day(day: str | dt.date) -> dt.date:
    """A ``YYYY-MM-DD`` string or date as a date."""
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(day)


def as_instant(value: str | dt.datetime | None) -> dt.datetime | None:
    """A ``YYYY-MM-DD HH:MM:SS`` string (read as UTC) or datetime as an aware datetime."""
    if value is None:
        return None
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value


def day_range(day: str | dt.date) -> tuple[dt.datetime, dt.datetime]:
    """Start (inclusive) and end (exclusive) of a UTC calendar day."""
    d = as_day(day)
    start = dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)
    return start, start + dt.timedelta(days=1)


def on_utc_day(ts: Column | str, day: str | dt.date) -> Column:
    """Predicate: the timestamp falls on ``day`` in UTC."""
    start, end = day_range(day)
    ts = _col(ts)
    return (ts >= F.lit(start)) & (ts < F.lit(end))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC."""
    days = F.floor(F.unix_seconds(_col(ts)) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: Column | str) -> Column:
    """Hour of day (0-23) of a timestamp in UTC."""
    return F.floor(F.pmod(F.unix_seconds(_col(ts)), F.lit(SECONDS_PER_DAY)) / F.lit(3600)).cast("int")


def is_utc(zone: str) -> bool:
    """Whether ``zone`` names UTC itself."""
    return zone.upper() in ("UTC", "Z", "GMT", "ETC/UTC")


def in_zone(ts: Column | str, zone: str) -> Column:
    """The timestamp whose UTC calendar reads what clocks in ``zone`` show at ``ts``."""
    return _col(ts) if is_utc(zone) else F.from_utc_timestamp(_col(ts), zone)


def from_zone(ts: Column | str, zone: str) -> Column:
    """The instant at which clocks in ``zone`` show ``ts``; a skipped time moves on by the gap, a repeated one is the first."""
    return _col(ts) if is_utc(zone) else F.to_utc_timestamp(_col(ts), zone)


def midnight_days_before(ts: Column, days: int, zone: str = "UTC") -> Column:
    """Midnight in ``zone`` of the day ``days`` days before the day of ``ts`` there."""
    day_index = F.floor(F.unix_seconds(in_zone(ts, zone)) / F.lit(SECONDS_PER_DAY)) - F.lit(days)
    return from_zone(F.timestamp_seconds(day_index * F.lit(SECONDS_PER_DAY)), zone)
