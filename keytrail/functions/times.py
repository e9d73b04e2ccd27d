"""Hit timestamp conversions. Days and weeks are UTC, regardless of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

_EPOCH = date(1970, 1, 1)


def seconds(time_col: str = "hit_time_gmt") -> Column:
    """Parse a hit time as epoch seconds, returning null unless it is exactly ten digits."""
    cast_expr = f"try_cast({time_col} AS bigint)"
    # Fast path: a ten-byte value that casts to a ten-digit number skips the slow regex check.
    all_digits = f"{cast_expr} >= 1000000000 OR {time_col} RLIKE '[0-9]{{10}}'"
    return F.expr(
        f"if(octet_length({time_col}) = 10 AND ({all_digits}), {cast_expr}, NULL)"
    )


def day_of(epoch_seconds: Column) -> Column:
    """Convert a column of epoch seconds to UTC dates."""
    return F.date_from_unix_date(F.floor(epoch_seconds / DAY).cast("int"))


def hit_day(time_col: str = "hit_time_gmt") -> Column:
    """Return the UTC date of a hit, or null if its timestamp is invalid."""
    return day_of(seconds(time_col))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return day_of(F.unix_seconds(timestamp))


def week_of(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def date_to_epoch_seconds(day: date) -> int:
    """Convert a date to epoch seconds at midnight UTC."""
    return (day - _EPOCH).days * DAY


def epoch_seconds_to_date(epoch_seconds: int) -> date:
    """Convert epoch seconds to a UTC date."""
    return _EPOCH + timedelta(days=epoch_seconds // DAY)


def day_sql(epoch_seconds: str) -> str:
    """Return ``day_of`` as a SQL expression, for partitioning a stored table."""
    return f"date_from_unix_date(int(floor({epoch_seconds} / {DAY})))"
