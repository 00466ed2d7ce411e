"""Per-sensor humidity baselines by month and by hour of day.

Thresholds are checked in integer hundredths, so a value exactly on a threshold is never an outlier.
"""

import math
from collections.abc import Callable
from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, hour, pandas_udf, sqrt, struct

from hygrolake.functions.measures import from_hundredths, hundredths
from hygrolake.functions.times import timestamp_ntz_literal
from hygrolake.operators.joins import hint_join_by_size
from hygrolake.plans.staging import local_month
from hygrolake.sources.storage import column_names

SIGMA_THRESHOLD = 3
MAX_CLIPPING_PASSES = 10
MIN_PROFILE_VALUES = 10

_CLIPPED_STATS_SCHEMA = (
    "kept_count bigint, dropped_count bigint, rounds int, humidity_mean double, humidity_stddev double, "
    "humidity_min bigint, humidity_max bigint"
)

# Wide enough for a sum of hundredths, and narrow enough that the product of two is still exact.
_WIDE_DECIMAL_TYPE = "decimal(18,0)"


def clipped_baselines(
    staged: DataFrame,
    sigma_threshold: int = SIGMA_THRESHOLD,
    max_passes: int = MAX_CLIPPING_PASSES,
) -> DataFrame:
    """Compute each sensor's humidity baseline per local month, removing outliers by iterative sigma clipping.

    Readings are first aggregated into a histogram, which has at most 10,001 bins regardless of the
    row count. All passes run on that histogram, so the table is scanned once.
    """
    sigma_clip_udf = _make_sigma_clipper(sigma_threshold, max_passes)
    return (
        staged.groupBy(
            "sensor_id", local_month(), hundredths("humidity_percent").alias("value")
        )
        .count()
        .groupBy("sensor_id", "month")
        .agg(collect_list(struct("value", "count")).alias("histogram"))
        .withColumn("clipped", sigma_clip_udf("histogram.value", "histogram.count"))
        .select("sensor_id", "month", "clipped.*")
        .withColumns(
            {name: from_hundredths(name) for name in ("humidity_min", "humidity_max")}
        )
    )


def fit_daily_cycles(staged: DataFrame, before: datetime) -> DataFrame:
    """Compute humidity mean and standard deviation per sensor and local hour, from readings prior to `before`.

    In hundredths, `value_sum` is n times the mean and `spread` is n^2 times the variance. Both are
    exact. Hours with too few readings or zero variance get no profile.
    """
    value = col("value")
    count = col("value_count")
    total = col("value_sum")
    return (
        _with_hour_and_value(
            staged.where(col("read_at_utc") < timestamp_ntz_literal(before))
        )
        .groupBy("sensor_id", "hour_of_day")
        .agg(
            F.count("*").alias("value_count"),
            F.sum(value).alias("value_sum"),
            F.sum(value * value).alias("squares"),
        )
        .withColumn(
            "spread",
            count.cast(_WIDE_DECIMAL_TYPE) * col("squares")
            - total.cast(_WIDE_DECIMAL_TYPE) * total,
        )
        .where((count >= MIN_PROFILE_VALUES) & (col("spread") > 0))
        .withColumns(
            {
                "expected_humidity": total / (100 * count),
                "humidity_stddev": sqrt("spread") / (100 * count),
            }
        )
        .drop("squares")
    )


def detect_cycle_anomalies(
    staged: DataFrame,
    cycles: DataFrame,
    since: datetime,
    sigma_threshold: int = SIGMA_THRESHOLD,
) -> DataFrame:
    """Return readings from `since` onwards whose absolute z-score against `cycles` exceeds `sigma_threshold`."""
    scaled_residual = (col("value") * col("value_count") - col("value_sum")).cast(
        _WIDE_DECIMAL_TYPE
    )
    z_score = scaled_residual / sqrt("spread")
    return (
        _with_hour_and_value(
            staged.where(col("read_at_utc") >= timestamp_ntz_literal(since))
        )
        .join(hint_join_by_size(cycles), ["sensor_id", "hour_of_day"])
        .where(scaled_residual * scaled_residual > sigma_threshold**2 * col("spread"))
        .select(
            "sensor_id",
            "read_at_utc",
            "humidity_percent",
            "expected_humidity",
            z_score.alias("z_score"),
        )
    )


def _with_hour_and_value(staged: DataFrame) -> DataFrame:
    return staged.withColumns(
        {"hour_of_day": hour("read_at_local"), "value": hundredths("humidity_percent")}
    )


def _make_sigma_clipper(
    sigma_threshold: int, max_passes: int
) -> Callable[[str, str], Column]:
    """Build a pandas UDF that computes sigma-clipped statistics from a histogram's values and counts."""
    output_columns = column_names(_CLIPPED_STATS_SCHEMA)

    def clip_histogram(values: np.ndarray, counts: np.ndarray) -> tuple:
        initial_count = int(counts.sum())
        for passes in range(max_passes + 1):
            count = int(counts.sum())
            total = int(counts @ values)
            # Centre on the integer mean so the sum of squares stays well within the int64 range.
            centred = values - total // count
            remainder = total % count
            scaled_variance = count * int(counts @ centred**2) - remainder**2
            is_inlier = np.abs(count * centred - remainder) <= math.isqrt(
                sigma_threshold**2 * scaled_variance
            )
            if passes == max_passes or is_inlier.all():
                break
            values = values[is_inlier]
            counts = counts[is_inlier]
        mean = total / (100 * count)
        stddev = math.sqrt(scaled_variance) / (100 * count)
        return (
            count,
            initial_count - count,
            passes,
            mean,
            stddev,
            values.min(),
            values.max(),
        )

    @pandas_udf(_CLIPPED_STATS_SCHEMA)
    def sigma_clip_udf(values: pd.Series, counts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            list(map(clip_histogram, values, counts)), columns=output_columns
        )

    return sigma_clip_udf
