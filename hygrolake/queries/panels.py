"""Queries for individual dashboard panels and the full dashboard refresh."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hygrolake.functions.times import local_date
from hygrolake.plans import coverage, dashboard, panel_requests, panels
from hygrolake.queries import snapshot
from hygrolake.queries.snapshot import NOW
from hygrolake.sources.scratch import new_scratch_path


def dashboard_refresh(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Write all 13 panels for every sensor over the last 90 days, and return their sizes."""
    warehouse = snapshot.warehouse(spark, data_dir, *dashboard.DASHBOARD_MARTS, now=now)
    return dashboard.refresh_dashboard(
        warehouse, now, new_scratch_path(spark, "dashboard")
    )


def dashboard_labelled_charts(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Write the four time series charts for the last 90 days with display labels, and return them as named series."""
    warehouse = snapshot.warehouse(spark, data_dir, "daily_summary", now=now)
    return dashboard.write_labelled_charts(
        warehouse, now - dashboard.DEFAULT_RANGE, now, new_scratch_path(spark, "charts")
    )


def panel_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's latest valid temperature and humidity with their dashboard colours."""
    return panels.with_colours(
        panels.latest_readings(snapshot.staged_readings(spark, data_dir))
    )


def panel_freshness_and_total(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return each sensor's count of valid readings and the minutes since the latest one."""
    return panels.freshness_and_total(snapshot.readings(spark, data_dir), now)


def last_known_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's last reported value of every measure, even if it is missing from later rows."""
    return panels.last_known_values(snapshot.readings(spark, data_dir))


def panel_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature and humidity per requested range: individual readings up to 30 days, otherwise daily means."""
    staged_df = snapshot.staged_readings(spark, data_dir)
    daily_df = snapshot.daily(spark, data_dir)
    return panel_requests.timeseries(
        staged_df, daily_df, _load_requests(spark, data_dir)
    )


def panel_timeseries_legend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, maximum and mean of the points plotted for each request."""
    return panel_requests.timeseries_legend(
        snapshot.staged_readings(spark, data_dir), _load_requests(spark, data_dir)
    )


def panel_rolling_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 7-day and 30-day moving averages of the points plotted for each request."""
    staged_df = snapshot.staged_readings(spark, data_dir)
    daily_df = snapshot.daily(spark, data_dir)
    return panel_requests.rolling_averages(
        staged_df, daily_df, _load_requests(spark, data_dir)
    )


def panel_daily_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily minimum, mean and maximum for each requested range from the daily mart."""
    return panel_requests.daily_ranges(
        snapshot.mart(spark, data_dir, "daily_summary"), _load_requests(spark, data_dir)
    )


def panel_hour_month_heatmaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the temperature and humidity heatmap cells by month and hour from the hourly mart."""
    return panels.hour_month_heatmaps(snapshot.mart(spark, data_dir, "hourly_profile"))


def panel_ranked_days(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return each sensor's coldest and most humid days from the extreme days mart."""
    return panels.ranked_days(snapshot.mart(spark, data_dir, "extreme_days", now))


def panel_longest_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's 20 longest high-humidity streaks from the streak mart."""
    return panels.longest_streaks(snapshot.mart(spark, data_dir, "humidity_streaks"))


def time_in_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time spent in each dashboard colour band per sensor and month."""
    return coverage.time_in_bands(snapshot.staged_readings(spark, data_dir))


def calendar_heatmap(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return each sensor's daily means and data coverage for the past year, including days with no data."""
    return coverage.calendar_heatmap(
        snapshot.staged_readings(spark, data_dir), local_date(now)
    )


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot.table(spark, data_dir, "panel_requests")
