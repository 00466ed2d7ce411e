"""Rounding, conversion, averaging and banding of measurements."""

import math
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, nanvl, rint, signum, try_divide, when

from hygrolake.functions.columns import ColumnOrName, column

MEASURE_TYPE = "decimal(5,2)"
TOTAL_TYPE = "decimal(18,2)"

# The smallest magnitude that overflows MEASURE_TYPE after rounding.
_OVERFLOW_THRESHOLD = 999.995


def celsius_to_fahrenheit(celsius: ColumnOrName) -> Column:
    """Convert degrees Celsius to degrees Fahrenheit."""
    return column(celsius) * 9 / 5 + 32


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, column(value))


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null."""
    return nanvl(value, lit(None))


def two_places(value: ColumnOrName) -> Column:
    """Convert a double to decimal(5,2), rounding its shortest decimal representation half away from zero.

    Returns null if the value is NaN, infinite or too large. Equivalent to `try_cast`, which formats every
    double as a string and takes three times as long. Comparing the value with the double nearest to
    the rounding midpoint is sufficient.
    """
    magnitude = F.abs(value)
    floored = floor(magnitude * 100)
    rounded = floored + (magnitude >= (floored + 0.5) / 100).cast("int")
    return from_hundredths(
        when(magnitude < _OVERFLOW_THRESHOLD, rounded * signum(value))
    )


def hundredths(value: ColumnOrName) -> Column:
    """Convert a scale-2 decimal to integer hundredths for fast, exact addition and comparison."""
    return rint(column(value) * 100.0).cast("bigint")


def from_hundredths(value: ColumnOrName) -> Column:
    """Convert integer hundredths to decimal(5,2).

    Multiplying by 0.01 would allocate a BigDecimal per row, whereas casting an interval uses 64-bit arithmetic.
    """
    return (column(value) * timedelta(seconds=0.01)).cast(MEASURE_TYPE)


def widen_for_sum(value: ColumnOrName) -> Column:
    """Cast a scale-2 decimal to the widest type that Spark still sums as a 64-bit integer. The sum is TOTAL_TYPE."""
    return column(value).cast("decimal(8,2)")


def rounded_ratio(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Divide a decimal total by a count, rounding once to two decimal places; null if the count is 0."""
    return try_divide(column(total).cast(TOTAL_TYPE), count).cast(MEASURE_TYPE)


def rounded_mean(value: ColumnOrName) -> Column:
    """Aggregate a decimal column to its exact mean, rounded once. `avg` would round to six decimal places first."""
    return rounded_ratio(F.sum(widen_for_sum(value)), F.count(value))


def classify_band(value: ColumnOrName, bands: Mapping[str, float | None]) -> Column:
    """Return the name of the highest band whose lower bound the value meets, or null for null input.

    `bands` maps names to inclusive lower bounds in ascending order. The first band has no lower bound.
    """
    value = column(value)
    lowest_band, *higher_bands = bands
    band_expr = when(value.isNotNull(), lowest_band)
    for name in higher_bands:
        band_expr = when(value >= bands[name], name).otherwise(band_expr)
    return band_expr
