"""Time columns: epoch milliseconds, UTC days and window bound texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000
TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def millis_to_time(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def utc_day(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond instant, independent of the session zone."""
    return F.date_from_unix_date(F.floor(ms / DAY_MS).cast("int"))


def floor_to(ms: Column, size_ms: int) -> Column:
    """Epoch-aligned bucket start of an epoch-millisecond time."""
    return (F.floor(ms / size_ms) * size_ms).cast("bigint")


def millis_text(ms: Column) -> Column:
    """Epoch milliseconds as ``yyyy-MM-dd HH:mm:ss`` (session zone, UTC for the jobs)."""
    return F.date_format(F.timestamp_millis(ms), TEXT_FORMAT)


def text_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a timestamp; null when it does not parse."""
    return F.try_to_timestamp(text, F.lit(TEXT_FORMAT))


def text_millis(text: Column) -> Column:
    return F.unix_millis(text_time(text))


def text_date_id(text: Column) -> Column:
    """Date part of a date-time text as ``yyyy-MM-dd``; null when it does not parse."""
    return F.date_format(text_time(text), "yyyy-MM-dd")
