"""UTC calendar arithmetic on timestamp columns.

All results are derived from microseconds since the Unix epoch, so they do not depend on the session time zone.
Arguments are column names or SQL expressions; durations are integer microseconds.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
HOURS_PER_WEEK = 168

# 1970-01-01 was a Thursday: four days after a Sunday and three after a Monday.
_EPOCH_HOUR_OF_WEEK = 4 * 24
_EPOCH_DAYS_AFTER_MONDAY = 3

# Device timestamp format: 'yyyy-MM-dd HH:mm:ss' with up to six fractional digits.
_DEVICE_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?\z"


def _floor_sql(timestamp: str, period: int) -> str:
    return f"(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {period}))"


def _period_index_sql(timestamp: str, period: int) -> str:
    return f"({_floor_sql(timestamp, period)} div {period})"


def period_index(timestamp: str, period: int) -> Column:
    """Return the number of periods from the Unix epoch to ``timestamp``, rounded down; negative before 1970."""
    return F.expr(_period_index_sql(timestamp, period))


def period_start(timestamp: str, period: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``period``."""
    return F.expr(f"timestamp_micros({_floor_sql(timestamp, period)})")


def micros_between(start: str, end: str) -> Column:
    return F.expr(f"unix_micros({end}) - unix_micros({start})")


def hour_of_day(timestamp: str) -> Column:
    return F.expr(f"int(pmod({_period_index_sql(timestamp, HOUR)}, 24))")


def hour_of_week(timestamp: str) -> Column:
    """Return the hour of the week, from 0 (Sunday 00:00) to 167 (Saturday 23:00)."""
    return F.expr(
        f"int(pmod({_period_index_sql(timestamp, HOUR)} + {_EPOCH_HOUR_OF_WEEK}, {HOURS_PER_WEEK}))"
    )


def day_hour(week_hour: str = "week_hour") -> Column:
    """Format an ``hour_of_week`` as '<weekday>_<hour>', such as '3_8', where Sunday is weekday 1."""
    return F.expr(f"concat({week_hour} div 24 + 1, '_', {week_hour} % 24)").alias(
        "day_hour"
    )


def utc_date(timestamp: str) -> Column:
    return F.expr(f"date_from_unix_date(int({_period_index_sql(timestamp, DAY)}))")


def week_start(date: Column) -> Column:
    """Return the Monday on or before ``date``."""
    return F.date_sub(date, F.pmod(F.unix_date(date) + _EPOCH_DAYS_AFTER_MONDAY, 7))


def parse_device_time(text: Column) -> Column:
    """Parse a device timestamp as UTC, returning null if the format does not match exactly or the value is invalid."""
    return F.when(
        text.rlike(_DEVICE_TIME_PATTERN),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    )
