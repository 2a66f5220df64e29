"""Date expressions for ``timestamp_ntz`` columns, all independent of the session time zone and locale."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    datediff,
    dayname,
    dayofmonth,
    dayofweek,
    expr,
    month,
    monthname,
    quarter,
    trunc,
    year,
)

# Sentinel end date for current versions. Also marks staging rows that do not represent a change.
END_OF_TIME = date(9999, 12, 31)

SECONDS_PER_DAY = 86400


def day_of_week(timestamp_col: str) -> Column:
    """Return the day of week (Sunday = 0, Saturday = 6)."""
    return dayofweek(timestamp_col) - 1


def calendar_attributes(timestamp_col: str) -> dict[str, Column]:
    """Return the warehouse's seven calendar attributes, keyed by name."""
    return {
        "year": year(timestamp_col),
        "quarter": quarter(timestamp_col),
        "month": month(timestamp_col),
        "month_name": monthname(timestamp_col),
        "day": dayofmonth(timestamp_col),
        "dow": day_of_week(timestamp_col),
        "day_name": dayname(timestamp_col),
    }


def truncate_to_day(timestamp_col: str) -> Column:
    """Cast a timestamp to a date."""
    return expr(f"cast({timestamp_col} as date)")


def truncate_to_month(timestamp_col: str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(truncate_to_day(timestamp_col), "month")


def calendar_days_between(start: str, end: str) -> Column:
    """Count the day boundaries crossed from ``start`` to ``end``."""
    return datediff(truncate_to_day(end), truncate_to_day(start))


def calendar_months_between(start: str, end: str) -> Column:
    """Count the month boundaries crossed from ``start`` to ``end``."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def elapsed_seconds(start: str, end: str) -> Column:
    """Return the seconds elapsed from ``start`` to ``end`` as an exact decimal."""
    return expr(f"cast({end} - {start} as decimal(18, 6))")


def elapsed_days(start: str, end: str) -> Column:
    """Return the fractional days elapsed from ``start`` to ``end``."""
    return elapsed_seconds(start, end).cast("double") / SECONDS_PER_DAY


def format_dates(*date_cols: str) -> dict[str, Column]:
    """Format date columns as yyyy-MM-dd strings, for clients whose timestamps cannot represent ``END_OF_TIME``."""
    return {name: col(name).cast("string") for name in date_cols}
