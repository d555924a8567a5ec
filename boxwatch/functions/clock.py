"""Date and timestamp helpers that are independent of the session time zone."""

import zoneinfo
from datetime import date, timedelta
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = date(1970, 1, 1)
_WALL_CLOCK_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def days_before(day: date, days: int) -> date:
    """Subtract `days` from a date, clamping at `date.min`."""
    return date.fromordinal(max(1, day.toordinal() - days))


def utc_midnight(day: date) -> Column:
    """Return midnight UTC on the given date, as a constant that allows predicate pushdown."""
    return timestamp_seconds(lit((day - _EPOCH).days * DAY))


def in_date_range(ts: str, start_date: date, end_date: date) -> Column:
    """Check whether the timestamp's UTC date is between `start_date` and `end_date`, inclusive."""
    return (col(ts) >= utc_midnight(start_date)) & (
        col(ts) < utc_midnight(end_date + timedelta(days=1))
    )


def explode_date_range(start_date: date | Column, end_date: date | Column) -> Column:
    """Generate one row per date from `start_date` to `end_date`, inclusive."""
    return explode(
        when(lit(start_date) <= lit(end_date), sequence(lit(start_date), lit(end_date)))
    )


def period_number(ts: Column | str, seconds: int | Column) -> Column:
    """Return the index of the tumbling window containing the timestamp, counted from the Unix epoch."""
    return floor(unix_seconds(ts) / seconds)


def period_start(ts: Column | str, seconds: int | Column) -> Column:
    """Return the start of the tumbling window containing the timestamp."""
    return timestamp_seconds(period_number(ts, seconds) * seconds)


def utc_date(ts: Column | str) -> Column:
    return date_from_unix_date(period_number(ts, DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    return pmod(period_number(ts, HOUR), lit(24)).cast("int")


def add_seconds(ts: Column | str, seconds: int | Column) -> Column:
    """Shift a timestamp by `seconds`, which may be negative."""
    return timestamp_micros(unix_micros(ts) + lit(seconds).cast("long") * 1_000_000)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds, including the fractional part."""
    return (unix_micros(end) - unix_micros(start)) / 1_000_000


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds after flooring both timestamps to whole seconds."""
    return unix_seconds(end) - unix_seconds(start)


def ntz_to_timestamp(ts_ntz: str) -> Column:
    """Convert a TIMESTAMP_NTZ column to a timestamp, interpreting it as UTC."""
    since_epoch = col(ts_ntz) - expr(_WALL_CLOCK_EPOCH)
    return timestamp_seconds(since_epoch.cast("decimal(18,6)"))


def timestamp_to_ntz(ts: str) -> Column:
    """Convert a timestamp column to TIMESTAMP_NTZ in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(ts), expr(_WALL_CLOCK_EPOCH))


def zone_or_utc(zone_col: str) -> Column:
    """Return the time zone if it is an exact IANA name that Spark supports, otherwise 'UTC'."""
    is_iana = expr(f"`{zone_col}` IN ({_quoted_zone_names()})")
    is_supported = expr(
        f"try_make_timestamp_ltz(2000, 1, 1, 0, 0, 0, `{zone_col}`) IS NOT NULL"
    )
    return when(is_iana & is_supported, col(zone_col)).otherwise("UTC")


@cache
def _quoted_zone_names() -> str:
    return ", ".join(f"'{name}'" for name in sorted(zoneinfo.available_timezones()))
