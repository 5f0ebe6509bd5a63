"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

``date_trunc`` and ``timestampdiff`` convert through the session time zone, which shifts local
times that fall in a daylight saving gap. These expressions give the same result in any time zone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    hour,
    lit,
    make_dt_interval,
    trunc,
)

from ladle.functions import ColumnLike, as_column


def _interval_since_year_one(time: ColumnLike) -> Column:
    return as_column(time) - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")


def exact_seconds(time: ColumnLike) -> Column:
    """Return the seconds since 0001-01-01 as a decimal with microsecond precision."""
    return _interval_since_year_one(time).cast("decimal(18,6)")


def whole_seconds(time: ColumnLike) -> Column:
    """Return the seconds since 0001-01-01, truncated to an integer."""
    return _interval_since_year_one(time).cast("long")


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Count the second boundaries crossed, e.g. 1 from 00:00:00.9 to 00:00:01.1."""
    return whole_seconds(end) - whole_seconds(start)


def interval(seconds: int) -> Column:
    """Build a day-time interval to add to a timestamp or compare with a timestamp difference."""
    return make_dt_interval(secs=lit(seconds))


def period_number(time: ColumnLike, period_seconds: int) -> Column:
    """Return the index of the fixed-length time bucket containing the timestamp."""
    return call_function("div", whole_seconds(time), lit(period_seconds))


def to_date(time: ColumnLike) -> Column:
    """Cast a timestamp to a date."""
    return as_column(time).cast("date")


def hour_start(time: ColumnLike) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return to_date(time).cast("timestamp_ntz") + make_dt_interval(hours=hour(time))


def week_start(time: ColumnLike) -> Column:
    """Return the date of the Monday that starts the timestamp's week."""
    return trunc(to_date(time), "week")


def on_or_after(column: str, start_date: str) -> str:
    """Build a SQL predicate that a date or timestamp column is on or after the given ISO date."""
    return f"{column} >= '{date.fromisoformat(start_date)}'"
