"""Queries for baselines, calibration, forecasting and clustering."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from hygrolake.functions.times import local_date
from hygrolake.models import baselines, calibration, clusters, drift, forecast
from hygrolake.queries import snapshot
from hygrolake.queries.snapshot import NOW
from hygrolake.sources.scratch import new_scratch_path
from hygrolake.sources.storage import overwrite_table

# Lookback window for anomaly detection.
SCORING_PERIOD = timedelta(days=7)


def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly humidity baselines per sensor, sigma-clipping outliers that pass the fixed range filter."""
    return baselines.clipped_baselines(snapshot.staged_readings(spark, data_dir))


def daily_cycle_anomalies(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Fit and save each sensor's hourly humidity baseline, and return the last week's anomalous readings."""
    staged_df = snapshot.staged_readings(spark, data_dir)
    scoring_start = now - SCORING_PERIOD
    cycles_df = overwrite_table(
        baselines.fit_daily_cycles(staged_df, scoring_start),
        new_scratch_path(spark, "daily_cycles"),
    )
    return baselines.detect_cycle_anomalies(staged_df, cycles_df, scoring_start)


def sensor_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's humidity offset, adjusted so that sensors covering different seasons are comparable."""
    return calibration.sensor_offsets(snapshot.daily(spark, data_dir))


def sensor_drift_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sensor drift, with its onset and rate, so that sensors can be replaced before they raise false alerts."""
    return drift.detect_sensor_drift(snapshot.daily(spark, data_dir))


def humidity_forecast_next_day(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Train and save a model of next-day mean humidity, and return its forecasts for the held-out last two weeks."""
    staged_df = snapshot.staged_readings(spark, data_dir)
    holdout_range = forecast.held_out_date_range(local_date(now))
    return forecast.forecast_humidity(
        staged_df, holdout_range, new_scratch_path(spark, "model")
    ).forecasts


def humid_day_risk(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Train and save a next-day high-humidity classifier, and return its forecasts for the held-out last two weeks."""
    staged_df = snapshot.staged_readings(spark, data_dir)
    holdout_range = forecast.held_out_date_range(local_date(now))
    return forecast.forecast_humid_days(
        staged_df, holdout_range, new_scratch_path(spark, "model")
    ).forecasts


def sensor_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sensors into four groups by daily temperature profile, such as heated, sunny or sheltered rooms."""
    return clusters.cluster_daily_profiles(snapshot.staged_readings(spark, data_dir))
