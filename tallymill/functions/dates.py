"""Date and time expressions. All use UTC, regardless of the session time zone."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59, the range of an SQL timestamp.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null if out of range so that one bad value cannot fail a stream."""
    return F.timestamp_seconds(
        F.when(seconds.between(_FIRST_SECOND, _LAST_SECOND), seconds)
    )


def period_start(timestamp: Column, period_seconds: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned window of ``period_seconds`` seconds."""
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(seconds - F.pmod(seconds, period_seconds))


def hour_fields(timestamp: Column) -> dict[str, Column]:
    """Extract the year, month, day and hour from a timestamp."""
    seconds = F.unix_seconds(timestamp)
    date = F.date_from_unix_date(F.floor(seconds / 86_400).cast("int"))
    hour = (F.pmod(seconds, 86_400) / SECONDS_PER_HOUR).cast("int")
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "hour": hour,
    }


def days_apart(date_str: Column, reference_date: datetime.date) -> Column:
    """Return the absolute difference in days, or null if ``date_str`` is not a valid yyyy-MM-dd date."""
    date = F.when(
        date_str.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), date_str.try_cast("date")
    )
    return F.abs(F.datediff(F.lit(reference_date), date))


def truncate_to_utc_hour(dt: datetime.datetime) -> datetime.datetime:
    """Truncate ``dt`` to the start of its UTC hour. Naive datetimes are treated as UTC."""
    dt = dt.astimezone(datetime.UTC) if dt.tzinfo else dt.replace(tzinfo=datetime.UTC)
    return dt.replace(minute=0, second=0, microsecond=0)
