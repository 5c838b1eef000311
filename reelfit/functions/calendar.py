"""Extract UTC date and time fields from epoch seconds, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    floor,
    month,
    timestamp_add,
    year,
)

SECONDS_PER_DAY = 86_400


def utc_datetime(seconds: str = "ts") -> Column:
    """Convert epoch seconds to a ``TIMESTAMP_NTZ`` in UTC."""
    return timestamp_add(
        "SECOND", col(seconds), expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def utc_date(seconds: str = "ts") -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(col(seconds) / SECONDS_PER_DAY).cast("int"))


def utc_year(seconds: str = "ts") -> Column:
    """Extract the UTC year from epoch seconds."""
    return year(utc_date(seconds))


def utc_month(seconds: str = "ts") -> Column:
    """Extract the UTC month (1 to 12) from epoch seconds."""
    return month(utc_date(seconds))


def to_naive_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be in UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt
