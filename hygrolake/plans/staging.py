"""Clean raw readings into the staging view that all marts and panels read.

Nearly every job starts here, and building these columns takes hundreds of JVM calls, so the expressions are cached.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from hygrolake.functions.measures import nan_to_null, two_places
from hygrolake.functions.times import day_of, start_of_month, to_local
from hygrolake.settings import CELSIUS_RANGE, HUMIDITY_RANGE
from hygrolake.sources.tables import MEASURES


def has_valid_measures() -> Column:
    """Check that temperature and humidity are within the sensor's range. NaN sorts above every number, so it fails."""
    return col("temperature_c").between(*CELSIUS_RANGE) & col(
        "humidity_percent"
    ).between(*HUMIDITY_RANGE)


@cache
def is_valid() -> Column:
    """Check that a raw reading has a timestamp and in-range values. Fahrenheit is not validated."""
    return isnotnull("read_at") & has_valid_measures()


def stage_readings(readings: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return valid readings with UTC and local time, measures rounded to two decimals, and `passthrough_columns`.

    Ranges are checked before rounding, and duplicates are not removed.
    """
    return readings.where(is_valid()).select(
        "sensor_id", *_staged_columns(), *passthrough_columns
    )


def local_day() -> Column:
    """Return a staged reading's local date as `day`."""
    return day_of("read_at_local").alias("day")


def local_month() -> Column:
    """Return the first day of a staged reading's local month as `month`."""
    return start_of_month("read_at_local").alias("month")


def rejection_reason() -> Column:
    """Return the first reason a raw reading fails validation, or null if it is valid."""
    return (
        when(isnull("read_at"), "missing_time")
        .when(nan_to_null("temperature_c").isNull(), "missing_temperature")
        .when(~col("temperature_c").between(*CELSIUS_RANGE), "temperature_out_of_range")
        .when(nan_to_null("humidity_percent").isNull(), "missing_humidity")
        .when(
            ~col("humidity_percent").between(*HUMIDITY_RANGE), "humidity_out_of_range"
        )
    )


def get_rejected_readings(readings: DataFrame) -> DataFrame:
    """Return exactly the rows that `stage_readings` drops, unchanged except for an added `reason`."""
    return readings.withColumn("reason", rejection_reason()).where(isnotnull("reason"))


@cache
def _staged_columns() -> tuple[Column, ...]:
    return (
        col("read_at").alias("read_at_utc"),
        to_local("read_at").alias("read_at_local"),
        *(two_places(measure).alias(measure) for measure in MEASURES),
    )
