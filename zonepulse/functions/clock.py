"""Arithmetic on wall-clock times and UTC instants, both represented as `timestamp_ntz`.

`date_trunc`, `date_format` and `timestampdiff` are avoided on purpose. They convert through the session
time zone, which shifts any timestamp that falls in that zone's DST gap.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonepulse.functions.columns import ColumnOrName, as_column

TimestampLike = datetime | date | str


def wall_clock(moment: TimestampLike | None) -> Column:
    """Create a `timestamp_ntz` literal without time zone conversion."""
    return F.lit(None if moment is None else str(moment)).cast("timestamp_ntz")


def timestamp_from_parts(
    year: ColumnOrName,
    month: ColumnOrName,
    day: ColumnOrName,
    hour: ColumnOrName,
    minute: ColumnOrName,
) -> Column:
    """Build a timestamp from its components, or return null if they are invalid."""
    return F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0))


def add_hours(time: ColumnOrName, hours: Column | int) -> Column:
    return F.timestamp_add("HOUR", F.lit(hours), time)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (as_column(end) - as_column(start)).cast("bigint")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole hours from `start` to `end`, treating every day as 24 hours."""
    return (as_column(end) - as_column(start)).cast("interval hour").cast("bigint")


def floor_hour(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return add_hours(F.to_date(time).cast("timestamp_ntz"), F.hour(time))


def ceil_hour(time: ColumnOrName) -> Column:
    """Return the first hour boundary at or after the timestamp."""
    hour = floor_hour(time)
    return add_hours(hour, (as_column(time) > hour).cast("int"))


def hour_bucket(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour, for use as a grouping key on large tables.

    This compiles to integer arithmetic and is many times faster than `floor_hour`, but Spark allows only
    one time window per projection and drops rows with a null timestamp.
    """
    return F.window(time, "1 hour").start


def local_to_utc(local_ts: ColumnOrName, timezone: str) -> Column:
    """Convert local time to UTC. Times in a DST gap shift forward; ambiguous times use the earlier instant."""
    return F.convert_timezone(F.lit(timezone), F.lit("UTC"), local_ts)


def utc_to_local(utc_ts: ColumnOrName, timezone: str) -> Column:
    """Convert a UTC instant to local time in the given time zone."""
    return F.convert_timezone(F.lit("UTC"), F.lit(timezone), utc_ts)


def zoned_to_utc(zoned_ts: ColumnOrName) -> Column:
    """Convert a time-zone-aware Spark `timestamp` to a `timestamp_ntz` in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(zoned_ts), wall_clock("1970-01-01")
    )


def iso_timestamp(utc_ts: ColumnOrName, timezone: str) -> Column:
    """A UTC instant as local time with its offset, such as `2023-11-05T01:00:00-04:00`."""
    local_ts = utc_to_local(utc_ts, timezone)
    offset_seconds = seconds_between(utc_ts, local_ts)
    offset_minutes = F.floor(F.abs(offset_seconds) / 60)
    return F.format_string(
        "%.19s%s%02d:%02d",
        F.translate(local_ts.cast("string"), " ", "T"),
        F.when(offset_seconds < 0, "-").otherwise("+"),
        F.floor(offset_minutes / 60),
        offset_minutes % 60,
    )


def horizon_start(now: ColumnOrName, timezone: str) -> Column:
    """Return the UTC instant of the next local hour boundary; exactly 10:00 gives 11:00."""
    local_ts = utc_to_local(now, timezone)
    return add_hours(as_column(now) - (local_ts - floor_hour(local_ts)), 1)


def horizon_instants(now: ColumnOrName, timezone: str, hours: int) -> Column:
    """Return an array of `hours` consecutive hourly UTC instants, starting at `horizon_start`."""
    start = horizon_start(now, timezone)
    return F.transform(
        F.sequence(F.lit(0), F.lit(hours - 1)), lambda step: add_hours(start, step)
    )
