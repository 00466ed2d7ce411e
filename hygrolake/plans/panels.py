"""Queries for each dashboard panel, computed for all sensors at once."""

from datetime import datetime, timedelta
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    make_timestamp_ntz,
    struct,
    when,
)

from hygrolake.functions.measures import classify_band, nan_to_null
from hygrolake.functions.times import (
    timestamp_ntz_literal,
    start_of_day,
    whole_steps_between,
)
from hygrolake.plans import staging, trends
from hygrolake.plans.marts import CHART_MEASURES
from hygrolake.settings import FRESHNESS_BANDS, HUMIDITY_BANDS, TEMPERATURE_BANDS
from hygrolake.sources.tables import MEASURES

# Longest range plotted at raw resolution, placeholder year for the heatmap axis, and streaks shown per sensor.
MAX_RAW_RANGE = timedelta(days=30)
HEATMAP_YEAR = 2024
MAX_DISPLAYED_STREAKS = 20


class Resolution(StrEnum):
    """The granularity of a chart point: one reading, or the means of a local day."""

    RAW = "raw"
    DAILY = "daily"


def latest_readings(staged: DataFrame) -> DataFrame:
    """Return each sensor's latest staged reading and its `total_readings`. Also supports streaming DataFrames.

    Ties are broken by highest humidity, then highest temperature.
    """
    latest = F.max(struct("read_at_utc", "humidity_percent", "temperature_f"))
    return (
        staged.groupBy("sensor_id")
        .agg(latest.alias("latest"), count("*").alias("total_readings"))
        .select(
            "sensor_id",
            "latest.read_at_utc",
            "latest.temperature_f",
            "latest.humidity_percent",
            "total_readings",
        )
    )


def with_colours(latest: DataFrame) -> DataFrame:
    """Select temperature and humidity from `latest_readings`, each with its panel's colour band."""
    return latest.select(
        "sensor_id",
        "read_at_utc",
        _as_double("temperature_f"),
        classify_band("temperature_f", TEMPERATURE_BANDS).alias("temperature_band"),
        _as_double("humidity_percent"),
        classify_band("humidity_percent", HUMIDITY_BANDS).alias("humidity_band"),
    )


def with_freshness(sensors: DataFrame, now: datetime) -> DataFrame:
    """Add the minutes since `last_read_at`, truncated toward zero, and the matching freshness band."""
    with_age = sensors.withColumn(
        "age_minutes",
        whole_steps_between(
            "last_read_at", timestamp_ntz_literal(now), timedelta(minutes=1)
        ),
    )
    return with_age.withColumn(
        "freshness_band", classify_band("age_minutes", FRESHNESS_BANDS)
    )


def freshness_and_total(readings: DataFrame, now: datetime) -> DataFrame:
    """Return the count of valid readings and the age of the latest one for every sensor in the raw table."""
    valid_time = when(staging.is_valid(), col("read_at"))
    totals = readings.groupBy("sensor_id").agg(
        count(valid_time).alias("total_readings"),
        F.max(valid_time).alias("last_read_at"),
    )
    return with_freshness(totals, now)


def last_known_values(readings: DataFrame) -> DataFrame:
    """Return each sensor's latest raw value and its timestamp for every measure, ignoring nulls and NaNs."""
    columns = []
    for measure in MEASURES:
        has_value = isnotnull("read_at") & nan_to_null(measure).isNotNull()
        latest = F.max(when(has_value, struct("read_at", measure)))
        columns += [
            latest[measure].alias(measure),
            latest["read_at"].alias(f"{measure}_at"),
        ]
    return readings.groupBy("sensor_id").agg(*columns)


def raw_points(staged: DataFrame) -> DataFrame:
    """Return one chart point per reading, timestamped in UTC."""
    return staged.select(
        "sensor_id", col("read_at_utc").alias("point_time"), *CHART_MEASURES.values()
    )


def day_points(daily: DataFrame) -> DataFrame:
    """Return each day's means as a chart point, timestamped at midnight."""
    return trends.daily_points(daily, start_of_day("day").alias("point_time"))


def format_timeseries(
    points: DataFrame, resolution: Resolution, *keys: str
) -> DataFrame:
    """Format points for the time-series panel."""
    return points.select(
        *keys,
        lit(resolution).alias("resolution"),
        "point_time",
        *map(_as_double, CHART_MEASURES.values()),
    )


def compute_moving_averages(
    points: DataFrame, resolution: Resolution, key: str
) -> DataFrame:
    """Compute 7-day and 30-day moving averages per `key`. Window frames exclude points before the range."""
    moving_average_fn = (
        trends.over_readings if resolution is Resolution.RAW else trends.over_days
    )
    means = moving_average_fn(points, key, "point_time", "point_no")
    return means.select(
        key,
        "point_no",
        lit(resolution).alias("resolution"),
        *means.drop(key, "point_no").columns,
    )


def format_daily_ranges(daily: DataFrame) -> DataFrame:
    """Format the daily mart for the two range panels."""
    statistics = [
        f"{prefix}_{statistic}"
        for prefix in CHART_MEASURES
        for statistic in ("min", "avg", "max")
    ]
    return daily.select(
        "sensor_id",
        "day",
        *map(_as_double, statistics),
        start_of_day("day").alias("point_time"),
    )


def hour_month_heatmaps(hourly: DataFrame) -> DataFrame:
    """Map the hourly profile onto the time axis that a heatmap requires. `cell_time` is only a label."""
    cell_time = make_timestamp_ntz(
        lit(HEATMAP_YEAR), "month_num", lit(1), "hour_of_day", lit(0), lit(0)
    )
    return hourly.select(
        "sensor_id",
        cell_time.alias("cell_time"),
        _as_double("temp_f_avg"),
        _as_double("humidity_avg"),
    )


def ranked_days(
    extreme_days: DataFrame, categories: tuple[str, ...] = ("coldest", "most_humid")
) -> DataFrame:
    """Return the extreme-day rankings shown on the dashboard."""
    return extreme_days.where(col("category").isin(*categories)).select(
        "sensor_id",
        "category",
        "rank",
        "day",
        "temp_f_avg",
        "temp_f_extreme",
        "humidity_avg",
    )


def longest_streaks(streak_mart: DataFrame) -> DataFrame:
    """Return each sensor's top-ranked streaks from the streak mart."""
    return streak_mart.where(col("rank") <= MAX_DISPLAYED_STREAKS).select(
        "sensor_id",
        "rank",
        "streak_start",
        "streak_end",
        "duration_hours",
        "avg_humidity",
        "peak_humidity",
    )


def _as_double(name: str) -> Column:
    """Cast a column to double, since charts do not accept decimals."""
    return col(name).cast("double").alias(name)
