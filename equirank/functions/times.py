"""Date and time expressions. Timestamps are truncated in UTC regardless of session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def period_name(month_col: str, year_col: str | None = None) -> Column:
    """Label a rollup level: yyyy-MM for a month, yyyy for a year, and `all` for the grand total."""
    labels = [F.date_format(month_col, "yyyy-MM")]
    if year_col is not None:
        labels.append(F.date_format(year_col, "yyyy"))
    return F.coalesce(*labels, F.lit("all"))
