"""Summaries of staged readings by local day, month and hour, and rankings of extreme days.

Each summary is one scan and one shuffle of partial aggregates, so a high-volume sensor does not skew the shuffle.
"""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    col,
    count,
    count_if,
    date_format,
    hour,
    lit,
    make_date,
    month,
    monthname,
    percentile_approx,
    when,
)

from hygrolake.functions.columns import alias_columns
from hygrolake.functions.measures import (
    MEASURE_TYPE,
    TOTAL_TYPE,
    rounded_mean,
    rounded_ratio,
    widen_for_sum,
)
from hygrolake.operators.quantiles import QUARTILES
from hygrolake.operators.ranking import top_n_per_group
from hygrolake.plans.staging import local_day, local_month
from hygrolake.settings import EXTREME_DAYS, HIGH_HUMIDITY

# Prefix of the mart columns for each staged measure, and the two measures that the dashboard plots.
MEASURES_BY_PREFIX = {
    "temp_f": "temperature_f",
    "temp_c": "temperature_c",
    "humidity": "humidity_percent",
}
CHART_MEASURES = {"temp_f": "temperature_f", "humidity": "humidity_percent"}

DAILY_TOTALS_SCHEMA = "sensor_id bigint, day date, reading_count bigint, " + ", ".join(
    f"{prefix}_min {MEASURE_TYPE}, {prefix}_max {MEASURE_TYPE}, {prefix}_avg {MEASURE_TYPE}, "
    f"{prefix}_sum {TOTAL_TYPE}, {prefix}_count bigint"
    for prefix in MEASURES_BY_PREFIX
)
DAILY_COLUMNS = [
    "sensor_id",
    "day",
    "reading_count",
    *(
        f"{prefix}_{statistic}"
        for prefix in MEASURES_BY_PREFIX
        for statistic in ("min", "max", "avg")
    ),
]

# The rank error of a quartile is at most 1 / accuracy of a month's readings.
_QUARTILE_ACCURACY = 400


def daily_totals(staged: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Compute incrementally mergeable counts, sums, minimums and maximums per sensor and local day."""
    return staged.groupBy("sensor_id", local_day()).agg(
        *_total_aggregates(), *extra_aggregates
    )


@cache
def _total_aggregates() -> tuple[Column, ...]:
    aggregates = {"reading_count": count("*")}
    for prefix, measure in MEASURES_BY_PREFIX.items():
        aggregates[f"{prefix}_min"] = F.min(measure)
        aggregates[f"{prefix}_max"] = F.max(measure)
        aggregates[f"{prefix}_sum"] = F.sum(widen_for_sum(measure))
        aggregates[f"{prefix}_count"] = count(measure)
    return tuple(alias_columns(aggregates))


def merge_aggregates(
    prefixes: Iterable[str] = tuple(MEASURES_BY_PREFIX),
) -> list[Column]:
    """Return aggregate expressions that merge several rows of `daily_totals` into one."""
    aggregates = {"reading_count": F.sum("reading_count")}
    for prefix in prefixes:
        aggregates[f"{prefix}_min"] = F.min(f"{prefix}_min")
        aggregates[f"{prefix}_max"] = F.max(f"{prefix}_max")
        aggregates[f"{prefix}_sum"] = F.sum(f"{prefix}_sum").cast(TOTAL_TYPE)
        aggregates[f"{prefix}_count"] = F.sum(f"{prefix}_count")
    return alias_columns(aggregates)


def with_means(totals: DataFrame) -> DataFrame:
    """Add each measure's mean, computed from its sum and count columns."""
    return totals.withColumns(
        {
            f"{prefix}_avg": rounded_ratio(f"{prefix}_sum", f"{prefix}_count")
            for prefix in MEASURES_BY_PREFIX
        }
    )


def daily_summary(staged: DataFrame) -> DataFrame:
    """Compute the reading count and each measure's minimum, maximum and mean per sensor and local day."""
    return with_means(daily_totals(staged)).select(*DAILY_COLUMNS)


def monthly_summary(staged: DataFrame) -> DataFrame:
    """Compute exact minimums, maximums and means, and approximate quartiles, per sensor and local month."""
    statistics = {"reading_count": count("*")}
    for prefix, measure in CHART_MEASURES.items():
        quartiles = percentile_approx(
            measure, list(QUARTILES.values()), _QUARTILE_ACCURACY
        )
        statistics[f"{prefix}_min"] = F.min(measure)
        statistics |= {
            f"{prefix}_{name}": quartiles[index] for index, name in enumerate(QUARTILES)
        }
        statistics[f"{prefix}_max"] = F.max(measure)
        statistics[f"{prefix}_avg"] = rounded_mean(measure)
    return (
        staged.groupBy("sensor_id", local_month())
        .agg(*alias_columns(statistics))
        .select(
            "sensor_id",
            "month",
            date_format("month", "yyyy-MM").alias("month_label"),
            *statistics,
        )
    )


def hourly_profile(staged: DataFrame) -> DataFrame:
    """Compute each sensor's means by month of the year and local hour, across all years."""
    means = {
        f"{prefix}_avg": rounded_mean(measure)
        for prefix, measure in MEASURES_BY_PREFIX.items()
    }
    group_keys = {
        "month_num": month("read_at_local"),
        "hour_of_day": hour("read_at_local"),
    }
    return (
        staged.groupBy("sensor_id", *alias_columns(group_keys))
        .agg(count("*").alias("reading_count"), *alias_columns(means))
        .withColumn("month_name", monthname(make_date(lit(2000), "month_num", lit(1))))
        .select(
            "sensor_id",
            "month_num",
            "month_name",
            "hour_of_day",
            "reading_count",
            *means,
        )
    )


def one_year_before(today: date) -> Column:
    """Return the same date one year earlier."""
    return add_months(lit(today), -12)


def extreme_days(daily: DataFrame, today: date) -> DataFrame:
    """Rank each sensor's coldest, hottest and most humid days since a year before `today`, from the daily mart.

    `temp_f_extreme` is the daily minimum for the coldest days and the daily maximum for the hottest.
    """
    category = col("category")
    extreme = when(category == "coldest", col("temp_f_min")).when(
        category == "hottest", col("temp_f_max")
    )
    return _rank_extreme_days(daily, today, ["sensor_id"]).select(
        "sensor_id",
        "day",
        "temp_f_avg",
        extreme.alias("temp_f_extreme"),
        "humidity_avg",
        "category",
        "rank",
    )


def fleet_extreme_days(daily: DataFrame, today: date) -> DataFrame:
    """Rank the past year's coldest, hottest and most humid sensor-days across the fleet."""
    return _rank_extreme_days(daily, today, []).select(
        "category",
        "rank",
        "sensor_id",
        "day",
        "reading_count",
        "temp_f_avg",
        "humidity_avg",
    )


def fleet_daily_summary(staged: DataFrame) -> DataFrame:
    """Compute the daily summary over all fleet readings, with counts of reporting and high-humidity sensors."""
    totals = (
        with_means(daily_totals(staged))
        .groupBy("day")
        .agg(
            count("*").alias("sensor_count"),
            count_if(col("humidity_avg") >= HIGH_HUMIDITY).alias("damp_sensors"),
            *merge_aggregates(),
        )
    )
    statistics = [
        f"{prefix}_{statistic}"
        for prefix in CHART_MEASURES
        for statistic in ("min", "max", "avg")
    ]
    return with_means(totals).select(
        "day", "sensor_count", "reading_count", *statistics, "damp_sensors"
    )


def _rank_extreme_days(daily: DataFrame, today: date, keys: Sequence[str]) -> DataFrame:
    """Return the past year's top days per category. A single score column lets all three share a shuffle."""
    scored = daily.where(col("day") >= one_year_before(today)).selectExpr(
        "*",
        "stack(3, 'coldest', temp_f_avg, 'hottest', -temp_f_avg, 'most_humid', -humidity_avg) AS (category, score)",
    )
    return top_n_per_group(
        scored,
        [*keys, "category"],
        [asc_nulls_last("score"), "day", "sensor_id"],
        EXTREME_DAYS,
    )
