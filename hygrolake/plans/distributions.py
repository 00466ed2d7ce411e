"""Quantiles of the measures and of arrival delays.

Staged values have two decimal places, so their cardinality per group stays low regardless of row count.
Exact quantiles are computed from value histograms, which are pre-aggregated before the shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_format,
    explode,
    get,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    when,
)

from hygrolake.functions.columns import alias_columns
from hygrolake.functions.measures import from_hundredths, hundredths
from hygrolake.functions.times import day_of, seconds_between
from hygrolake.operators.quantiles import QUARTILES, quantile, with_ranks
from hygrolake.plans.marts import CHART_MEASURES
from hygrolake.plans.staging import local_month
from hygrolake.settings import MAX_GAP

WHISKER_IQR_MULTIPLIER = 1.5
DELAY_PERCENTILES = (50, 95, 99)

# Delay percentiles have a rank error of at most 1 / _DELAY_ACCURACY of a day's rows.
_DELAY_ACCURACY = 2000


def monthly_box_plots(staged: DataFrame) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts per sensor, local month and measure."""
    keys = ["sensor_id", "month", "measure"]
    group_window = Window.partitionBy(*keys)
    value = col("value")
    q1 = col("p25")
    q3 = col("p75")
    max_whisker_length = WHISKER_IQR_MULTIPLIER * (q3 - q1)
    is_inlier = value.between(q1 - max_whisker_length, q3 + max_whisker_length)
    return (
        with_ranks(_monthly_histogram(staged, "sensor_id"), keys)
        .withColumns(
            {
                name: quantile(fraction).over(group_window)
                for name, fraction in QUARTILES.items()
            }
        )
        .groupBy(*keys)
        .agg(
            F.sum("frequency").alias("value_count"),
            from_hundredths(F.min(when(is_inlier, value))).alias("whisker_low"),
            *(from_hundredths(F.min(name)).alias(name) for name in QUARTILES),
            from_hundredths(F.max(when(is_inlier, value))).alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(col("frequency"))).alias(
                "outlier_count"
            ),
        )
        .withColumn("measure", _measure_name())
    )


def fleet_quartiles(staged: DataFrame) -> DataFrame:
    """Compute exact fleet-wide quartiles per local month, per year and for all time in a single scan."""
    keys = ["period", "measure"]
    periods = array(
        date_format("month", "yyyy-MM"), date_format("month", "yyyy"), lit("all")
    )
    histogram = (
        _monthly_histogram(staged)
        .withColumn("period", explode(periods))
        .groupBy(*keys, "value")
        .agg(F.sum("frequency").alias("frequency"))
    )
    return (
        with_ranks(histogram, keys)
        .groupBy(*keys)
        .agg(
            F.sum("frequency").alias("value_count"),
            from_hundredths(F.min("value")).alias("min_value"),
            *(
                from_hundredths(quantile(fraction)).alias(name)
                for name, fraction in QUARTILES.items()
            ),
            from_hundredths(F.max("value")).alias("max_value"),
        )
        .withColumn("measure", _measure_name())
    )


def arrival_delays(readings: DataFrame) -> DataFrame:
    """Summarize ingestion latency per arrival day. Percentiles are approximated with a mergeable sketch."""
    sketch = percentile_approx(
        "delay", [percent / 100 for percent in DELAY_PERCENTILES], _DELAY_ACCURACY
    )
    percentiles = {
        f"p{percent}_seconds": sketch[index]
        for index, percent in enumerate(DELAY_PERCENTILES)
    }
    return (
        readings.where(isnotnull("read_at"))
        .withColumn("delay", seconds_between("read_at", "inserted_at"))
        .groupBy(day_of("inserted_at").alias("arrival_day"))
        .agg(
            count("*").alias("row_count"),
            count_if(col("delay") > MAX_GAP.total_seconds()).alias("over_two_hours"),
            *alias_columns(percentiles),
            F.max("delay").alias("max_seconds"),
        )
    )


def _monthly_histogram(staged: DataFrame, *keys: str) -> DataFrame:
    """Count occurrences of each `value` (in hundredths) per local month. `measure` is an index into CHART_MEASURES."""
    values = posexplode(array(*map(hundredths, CHART_MEASURES.values()))).alias(
        "measure", "value"
    )
    return (
        staged.select(*keys, local_month(), *CHART_MEASURES.values())
        .select(*keys, "month", values)
        .where(isnotnull("value"))
        .groupBy(*keys, "month", "measure", "value")
        .agg(count("*").alias("frequency"))
    )


def _measure_name() -> Column:
    return get(lit(list(CHART_MEASURES.values())), "measure")
