"""Date helpers for ``yyyyMMdd`` text keys.

Results never depend on the session time zone: instants are turned into days
through epoch seconds, and days are rendered from day numbers.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_day(text: Column) -> Column:
    """``yyyyMMdd`` text to a date; NULL when it is not a valid day."""
    return F.try_to_date(text, "yyyyMMdd")


def day_text(day: Column) -> Column:
    """A date column rendered as ``yyyyMMdd``."""
    return F.date_format(day, "yyyyMMdd")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_day_text(ts: Column) -> Column:
    return day_text(utc_date(ts))


def instant(value: datetime) -> Column:
    """A timestamp literal for an aware or UTC-naive datetime."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    micros = int(round(value.timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))


def utc(text: str) -> datetime:
    """Parse 'YYYY-MM-DD HH:MM[:SS]' as a UTC instant."""
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%d"):
        try:
            return datetime.strptime(text, fmt).replace(tzinfo=timezone.utc)
        except ValueError:
            continue
    raise ValueError(f"not a UTC time: {text!r}")


def as_day(text: str) -> date:
    return datetime.strptime(text, "%Y%m%d").date()


def shift_day(text: str, days: int) -> str:
    """``yyyyMMdd`` plus a number of days."""
    return (as_day(text) + timedelta(days=days)).strftime("%Y%m%d")


def day_range(start: str, end: str) -> list[str]:
    """All ``yyyyMMdd`` days from ``start`` to ``end``, both included."""
    return [shift_day(start, n) for n in range((as_day(end) - as_day(start)).days + 1)]


def month_start(text: str) -> str:
    return text[:6] + "01"


def render_time(value: datetime) -> str:
    """A run time as 'yyyy-MM-dd HH:mm:ss' in UTC."""
    if value.tzinfo is not None:
        value = value.astimezone(timezone.utc)
    return value.strftime("%Y-%m-%d %H:%M:%S")
