"""Arithmetic on `timestamp_ntz` that does not depend on the session time zone.

`timestampdiff`, `date_trunc` and `date_format` first interpret a naive timestamp in the session time zone,
which shifts values around that zone's DST transitions. The functions here avoid that conversion.
"""

from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    convert_timezone,
    from_utc_timestamp,
    lit,
    lpad,
    month,
    timestamp_micros,
    trunc,
    unix_micros,
    year,
)

from hygrolake.functions.columns import ColumnOrName, column
from hygrolake.settings import LOCAL_ZONE

EPOCH = datetime(1970, 1, 1)
TICK = timedelta(microseconds=1)


def as_utc(timestamp: datetime) -> datetime:
    """Normalize a datetime to naive UTC, the storage format for all timestamps. Naive input is assumed to be UTC."""
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def local_date(timestamp: datetime, zone: str = LOCAL_ZONE) -> date:
    """Return the local date of a timestamp in `zone`."""
    return as_utc(timestamp).replace(tzinfo=UTC).astimezone(ZoneInfo(zone)).date()


def to_micros(span: timedelta) -> int:
    """Convert a duration to microseconds."""
    return span // TICK


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal; `lit` would apply the system time zone."""
    return lit(as_utc(timestamp).isoformat()).cast("timestamp_ntz")


def is_within(timestamp: ColumnOrName, start: datetime, end: datetime) -> Column:
    """Return whether a timestamp is between `start` (exclusive) and `end` (inclusive)."""
    return (column(timestamp) > timestamp_ntz_literal(start)) & (
        column(timestamp) <= timestamp_ntz_literal(end)
    )


def interval_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the interval from `start` to `end`, which can be compared with a `timedelta`."""
    return column(end) - column(start)


def whole_steps_between(
    start: ColumnOrName, end: ColumnOrName, step: timedelta
) -> Column:
    """Return the number of `step` intervals between two timestamps, truncated toward zero."""
    return call_function("div", interval_between(start, end), lit(step))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in microseconds."""
    return whole_steps_between(start, end, TICK)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in fractional seconds."""
    return micros_between(start, end) / 1e6


def to_epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(timestamp_ntz_literal(EPOCH), timestamp)


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return timestamp_ntz_literal(EPOCH) + column(micros) * TICK


def slot(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing `timestamp`, counted from year 1."""
    return whole_steps_between(timestamp_ntz_literal(datetime.min), timestamp, width)


def slot_start(slot_index: ColumnOrName, width: timedelta) -> Column:
    """Return the start timestamp of a time bucket indexed by `slot`."""
    return timestamp_ntz_literal(datetime.min) + column(slot_index) * width


def to_local(utc_time: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    """Convert a UTC timestamp to local time in `zone`.

    Equivalent to `convert_timezone`, which looks up both time zones for every row and takes twice as long.
    """
    return from_epoch_micros(
        unix_micros(
            from_utc_timestamp(timestamp_micros(to_epoch_micros(utc_time)), zone)
        )
    )


def to_utc(local_time: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    """Convert a local timestamp in `zone` to UTC. Ambiguous times resolve to the first occurrence."""
    return convert_timezone(lit(zone), lit("UTC"), local_time)


def day_of(timestamp: ColumnOrName) -> Column:
    """Return the date of a timestamp."""
    return column(timestamp).cast("date")


def start_of_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(day_of(timestamp), "month")


def start_of_day(day: ColumnOrName) -> Column:
    """Return midnight at the start of a date, without time zone conversion."""
    return column(day).cast("timestamp_ntz")


def with_month_partition_columns(df: DataFrame, timestamp: ColumnOrName) -> DataFrame:
    """Add `year` and `month` columns from a timestamp or date, zero-padded to match the lake's partition paths."""
    return df.withColumns(
        {
            "year": lpad(year(timestamp).cast("string"), 4, "0"),
            "month": lpad(month(timestamp).cast("string"), 2, "0"),
        }
    )
