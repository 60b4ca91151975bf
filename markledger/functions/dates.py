"""Date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from markledger.functions.text import ColumnOrName

_SECONDS_PER_DAY = 86_400
_MICROS_PER_HOUR = 3_600_000_000


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def utc_year_start(year: int) -> Column:
    """Return the timestamp at which ``year`` begins in UTC."""
    return F.expr(f"make_timestamp({year:d}, 1, 1, 0, 0, 0, 'UTC')")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the hours elapsed between two timestamps, unaffected by daylight saving time."""
    return (F.unix_micros(end) - F.unix_micros(start)) / _MICROS_PER_HOUR
