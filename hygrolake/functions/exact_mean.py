"""Means of raw doubles that do not depend on the order of summation."""

from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, try_divide, when

from hygrolake.functions.columns import ColumnOrName, column

_FINEST_STEP = 2.0**-16
_STEP_RATIO = 2.0**26
# Parts are scaled down by a power of two, which is lossless, so that no sum of finite values overflows.
_SCALE = 2.0**-64


@dataclass(frozen=True)
class ExactMean:
    """Computes a mean by splitting doubles into parts that can be added and subtracted in any order.

    Trailing windows are computed as differences of running sums. With plain doubles, rounding errors
    would accumulate over a sensor's history, one extreme outlier would corrupt every later window, and
    a mean exactly at the alert threshold could fall on either side of it. Each part uses only about half
    of a double's significand bits, which leaves enough headroom to sum millions of them exactly.

    `largest` bounds the magnitude of the values and determines the number of parts: two for any
    plausible humidity. It only matters when sums are subtracted.
    """

    largest: float = 1000.0

    @property
    def _steps(self) -> list[float]:
        steps = [_FINEST_STEP]
        while steps[-1] * _STEP_RATIO <= self.largest:
            steps.append(steps[-1] * _STEP_RATIO)
        return steps

    @property
    def parts(self) -> list[str]:
        """Column names of the parts, least significant first."""
        return [f"sum_part{index}" for index in range(len(self._steps) + 1)]

    @property
    def columns(self) -> list[str]:
        """Column names of the terms returned by `amounts`."""
        return ["value_count", *self.parts]

    def amounts(self, value: ColumnOrName) -> dict[str, Column]:
        """Return the terms to sum for a column of finite or null values: the non-null count and the parts."""
        value_or_zero = coalesce(value, lit(0.0))
        remainders = [
            0.0,
            *(value_or_zero % step for step in self._steps),
            value_or_zero,
        ]
        parts = [(upper - lower) * _SCALE for lower, upper in pairwise(remainders)]
        return dict(zip(self.columns, [isnotnull(value).cast("bigint"), *parts]))

    def total(self) -> Column:
        """Return the total of the summed parts, still scaled by `_SCALE`."""
        return reduce(add, map(col, self.parts))

    def mean(self, other_total: Column | float = 0.0) -> Column:
        """Return the mean from the summed terms plus the `total` of any values summed separately; null if the count is 0."""
        return try_divide(self.total() + other_total, "value_count") / _SCALE


DEFAULT_EXACT_MEAN = ExactMean()


def is_outlier(value: ColumnOrName) -> Column:
    """Return whether a finite value exceeds the magnitude bound of `DEFAULT_EXACT_MEAN`."""
    return F.abs(value) > DEFAULT_EXACT_MEAN.largest


def exact_mean_terms(value: ColumnOrName) -> dict[str, Column]:
    """Return the terms to sum for `DEFAULT_EXACT_MEAN`. Outliers are counted but contribute zero to the sum."""
    return DEFAULT_EXACT_MEAN.amounts(
        when(is_outlier(value), 0.0).otherwise(column(value))
    )
