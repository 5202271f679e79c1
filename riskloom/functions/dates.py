"""Date helpers that are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.basic import ColumnOrName, as_column


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching stored audit timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def day_of(timestamp_col: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp_col).cast("date")


def week_start(date_col: ColumnOrName) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date_col, "week")


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_index(date_col: ColumnOrName) -> Column:
    """Return a sequential calendar month index for range frames and month differences."""
    return F.year(date_col) * 12 + F.month(date_col)


def year_and_month(date_col: ColumnOrName) -> list[Column]:
    """Return the ``year`` and ``month`` partition columns for event tables."""
    return [F.year(date_col).alias("year"), F.month(date_col).alias("month")]


def months_spanned(start: datetime, end: datetime) -> set[tuple[int, int]]:
    """Return all (year, month) pairs from ``start`` to ``end``, inclusive."""
    month_indices = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return {(index // 12, index % 12 + 1) for index in month_indices}
