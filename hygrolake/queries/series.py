"""Moving averages, row numbering and resampling over the full history, per sensor or pooled across sensors."""

from pyspark.sql import DataFrame, SparkSession

from hygrolake.plans import coverage, streaks, trends
from hygrolake.queries import snapshot


def moving_averages_by_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's moving averages over each sensor's trailing 336 and 1,440 readings."""
    return trends.over_readings(
        snapshot.staged_readings(spark, data_dir),
        "sensor_id",
        "read_at_utc",
        "reading_no",
    )


def moving_averages_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages over each sensor's trailing 7 and 30 daily means."""
    points_df = trends.daily_points(snapshot.daily(spark, data_dir))
    return trends.over_days(points_df, "sensor_id", "day", "day_no").drop("day_no")


def moving_averages_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-sensor moving averages over 7-day and 30-day time windows, which are correct at any cadence."""
    return trends.time_based_moving_averages(snapshot.staged_readings(spark, data_dir))


def resample_half_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each sensor to the 30-minute cadence that the marts assume, interpolating gaps of up to two hours."""
    return coverage.resample(snapshot.staged_readings(spark, data_dir))


def pooled_reading_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive row numbers to valid readings, ordered by time across all sensors."""
    return trends.with_global_index(snapshot.staged_readings(spark, data_dir))


def pooled_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages over the trailing 336 and 1,440 readings, treating all sensors as one series."""
    return trends.over_readings(
        snapshot.staged_readings(spark, data_dir), None, "read_at_utc", "reading_no"
    )


def pooled_humidity_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every high-humidity run, treating all sensors as one series."""
    return streaks.pooled_runs(snapshot.staged_readings(spark, data_dir))
