"""Column expressions for schedule times."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from berthwise import settings


def parse_time(text: Column, formats: Sequence[tuple[str, str]] = settings.TIME_FORMATS) -> Column:
    """Parse a cleaned time text with the first matching format, else null.

    Each format carries a guard regex, so only texts with exactly that shape
    (two-digit fields, nothing before or after) are parsed; an impossible
    calendar time (2026-02-30, hour 24) gives null.
    """
    result = None
    for guard, pattern in formats:
        branch = F.when(text.rlike(guard), F.try_to_timestamp(text, F.lit(pattern)))
        result = branch if result is None else F.coalesce(result, branch)
    return result


def work_date(ts: Column, start_hour: int = settings.WORK_DAY_START_HOUR) -> Column:
    """Operating day of a time: the day starts at ``start_hour`` o'clock."""
    return F.to_date(ts - F.expr(f"INTERVAL {int(start_hour)} HOURS"))


def hours_between(start: Column, end: Column, scale: int = 2) -> Column:
    """(end - start) in hours, rounded half away from zero, exact in decimal."""
    return round_div(F.unix_timestamp(end) - F.unix_timestamp(start), 3600, scale)


def days_between(start: Column, end: Column, scale: int = 2) -> Column:
    """(end - start) in days, rounded half away from zero, exact in decimal."""
    return round_div(F.unix_timestamp(end) - F.unix_timestamp(start), 86400, scale)


def round_div(seconds: Column, unit: int, scale: int = 2) -> Column:
    """seconds / unit rounded to ``scale`` places without binary float error."""
    exact = seconds.cast("decimal(20,0)") / F.lit(unit).cast("decimal(10,0)")
    return F.round(exact, scale).cast("double")


def raw_hours(start: Column, end: Column) -> Column:
    """(end - start) in hours as an unrounded double."""
    return (F.unix_timestamp(end) - F.unix_timestamp(start)) / F.lit(3600.0)


def hour_floor(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def format_date(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM-dd")
