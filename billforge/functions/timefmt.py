"""UTC instants: ISO text, days and billing-period arithmetic.

These expressions assume the session time zone is UTC (see
``billforge.session``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_MS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
ISO_MS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"


def iso_ms(ts: Column) -> Column:
    """An instant as ``yyyy-MM-ddTHH:mm:ss.SSSZ`` (UTC, milliseconds, truncated)."""
    return F.date_format(ts, ISO_MS_FORMAT)


def parse_iso_ms(text: Column) -> Column:
    """Parse strict ISO-8601 UTC text with milliseconds; null when it does not parse."""
    return F.when(
        F.coalesce(text.rlike(ISO_MS_PATTERN), F.lit(False)),
        F.try_to_timestamp(text, F.lit(ISO_MS_FORMAT)),
    )


def parse_iso_instant(text: Column) -> Column:
    """Parse ISO-8601 UTC text with or without fractional seconds; null otherwise."""
    pattern = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z\z"
    return F.when(
        F.coalesce(text.rlike(pattern), F.lit(False)),
        F.try_to_timestamp(F.regexp_replace(text, "Z$", "")),
    )


def utc_day(ts: Column) -> Column:
    """The start (00:00 UTC) of the day holding ``ts``."""
    return F.date_trunc("DAY", ts)


def add_days(ts: Column, days: Column) -> Column:
    """``ts`` plus whole days of 24 hours."""
    return F.timestamp_add("DAY", days, ts)


def add_months_overflowing(ts: Column, months: Column) -> Column:
    """Add months the billing way: from the first instant of the month, then add
    back the offset within the month. 31 January plus one month is 3 March."""
    start = F.date_trunc("MONTH", ts)
    return F.timestamp_add("MONTH", months, start) + (ts - start)


def add_interval(ts: Column, unit: Column, count: Column) -> Column:
    """Advance ``ts`` by ``count`` billing units (day, week, month or year).

    Null for an unknown unit."""
    return (
        F.when(unit == "day", add_days(ts, count))
        .when(unit == "week", add_days(ts, count * 7))
        .when(unit == "month", add_months_overflowing(ts, count))
        .when(unit == "year", add_months_overflowing(ts, count * 12))
    )
