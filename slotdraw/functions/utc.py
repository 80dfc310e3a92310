"""Truncate timestamps to UTC days and hours, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _floor_micros(timestamp: str, unit: int) -> str:
    return f"(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {unit}))"


def utc_hour(timestamp: str) -> Column:
    return F.expr(f"timestamp_micros({_floor_micros(timestamp, MICROS_PER_HOUR)})")


def utc_day(timestamp: str) -> Column:
    return F.expr(
        f"date_from_unix_date(int({_floor_micros(timestamp, MICROS_PER_DAY)} div {MICROS_PER_DAY}))"
    )
