"""Date arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, date, datetime
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    datediff,
    expr,
    floor,
    lit,
    unix_seconds,
    weekday,
    when,
)

# Lower bound of each lead-time bucket, in days before departure.
LEAD_BUCKET_STARTS = (0, 7, 14, 30)


def timestamp_literal(timestamp: datetime | None = None) -> Column:
    """Return a timestamp literal, defaulting to the current time. Naive datetimes are treated as UTC."""
    timestamp = timestamp or datetime.now(UTC)
    return lit(timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC))


def to_utc_date(timestamp: Column) -> Column:
    """Convert a timestamp to its UTC date."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def is_in_dates(date_col: Column, dates: list[date | None]) -> Column:
    """Build a null-safe IN predicate, using date literals to allow partition pruning."""
    is_listed = date_col.isin(
        [expr(f"DATE '{value.isoformat()}'") for value in dates if value is not None]
    )
    return is_listed | date_col.isNull() if None in dates else is_listed


def lead_time_days() -> Column:
    """Return the number of days from snapshot to departure, negative for past departures."""
    return datediff("depart_date", "snapshot_date")


def lead_time_bucket(
    lead_days: Column, lower_bounds: tuple[int, ...] = LEAD_BUCKET_STARTS
) -> Column:
    """Return a bucket label such as ``7-13``. Negative lead times go in the first bucket and nulls in the last."""
    bucket = lit(f"{lower_bounds[-1]}+")
    for start, end in reversed(list(pairwise(lower_bounds))):
        bucket = when(lead_days < end, f"{start}-{end - 1}").otherwise(bucket)
    return bucket


def day_type(date_col: Column) -> Column:
    """Return ``weekend`` for Saturday and Sunday, and ``weekday`` for other days and nulls."""
    return when(weekday(date_col) >= 5, "weekend").otherwise("weekday")
