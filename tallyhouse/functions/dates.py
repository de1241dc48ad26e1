"""UTC day, month and quarter helpers, independent of the session time zone."""

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400


def parse_date(value: date | str) -> date:
    """Parse an argument given as a date or 'YYYY-MM-DD'. Raise `ValueError` for anything else."""
    if isinstance(value, str):
        return date.fromisoformat(value)
    if isinstance(value, date) and not isinstance(value, datetime):
        return value
    raise ValueError(f"expected a date, not {value!r}")


def utc_midnight(day: date | str) -> datetime:
    """Return the start of a UTC day as a timezone-aware datetime."""
    return datetime.combine(parse_date(day), time.min, timezone.utc)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def day_start(day: Column) -> Column:
    """Return the start of a UTC day as a timestamp column."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def quarter_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC quarter."""
    return F.trunc(utc_date(timestamp), "quarter")


def month_label(day: ColumnOrName) -> Column:
    """Format a date as a month label like '2026-03'."""
    return F.substring_index(as_column(day).cast("string"), "-", 2)


def quarter_label(day: ColumnOrName) -> Column:
    """Format a date as a quarter label like '2026-Q1'."""
    return F.concat(
        F.year(day).cast("string"), F.lit("-Q"), F.quarter(day).cast("string")
    )


def is_in_quarter(timestamp: ColumnOrName, day: Column) -> Column:
    """Check whether a timestamp is in the quarter of `day`, as a range for predicate pushdown."""
    first_day = F.trunc(day, "quarter")
    start = day_start(first_day)
    end = day_start(F.add_months(first_day, 3))
    return (as_column(timestamp) >= start) & (as_column(timestamp) < end)
