"""Detect runs of high humidity, per sensor and for the fleet as a single series."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from hygrolake.functions.measures import rounded_ratio, widen_for_sum
from hygrolake.functions.times import interval_between, seconds_between
from hygrolake.operators.ranking import top_n_per_group
from hygrolake.operators.runs import Aggregations, find_runs
from hygrolake.operators.series import Series
from hygrolake.operators.windows import with_row_number
from hygrolake.settings import (
    HIGH_HUMIDITY,
    MAX_GAP,
    MIN_STREAK_MINUTES,
    MINUTES_PER_READING,
    STREAKS_PER_SENSOR,
)

# In the repeated hour when DST ends, two instants share a local time. The offset behind UTC orders
# them the same way as the UTC timestamp would, but adds almost nothing to the shuffle size.
_TIEBREAK_COLUMNS = ["behind_utc", "humidity_percent"]


def meets_min_duration() -> Column:
    """Check that a run's `reading_count` reaches the minimum streak duration at the assumed sampling interval."""
    return col("reading_count") * MINUTES_PER_READING >= MIN_STREAK_MINUTES


def longest_streaks(staged: DataFrame) -> DataFrame:
    """Build the streak mart: each sensor's longest runs of high humidity in local time, with their `rank`.

    Only a reading below the threshold ends a streak, and each reading counts as one assumed sampling interval.
    """
    streaks = _find_streaks(staged, "read_at_local", meets_min_duration())
    minutes = col("reading_count") * MINUTES_PER_READING
    return top_n_per_group(
        streaks, ["sensor_id"], [desc("reading_count"), "run_order"], STREAKS_PER_SENSOR
    ).select(
        "sensor_id",
        "streak_start",
        "streak_end",
        minutes.alias("duration_minutes"),
        (minutes / 60).cast("decimal(12,1)").alias("duration_hours"),
        "avg_humidity",
        "peak_humidity",
        "reading_count",
        "rank",
    )


def all_streaks(staged: DataFrame) -> DataFrame:
    """Return every streak that meets the mart's minimum duration, in UTC."""
    streaks = _find_streaks(staged, "read_at_utc", meets_min_duration())
    return streaks.select("sensor_id", "streak_start", "streak_end", "reading_count")


def gap_aware_streaks(staged: DataFrame, max_gap: timedelta = MAX_GAP) -> DataFrame:
    """Return every streak measured by elapsed time, in UTC. A gap longer than `max_gap` also ends a streak."""
    is_long_enough = interval_between("run_start", "run_end") >= timedelta(
        minutes=MIN_STREAK_MINUTES
    )
    return _find_streaks(staged, "read_at_utc", is_long_enough, max_gap).select(
        "sensor_id",
        "streak_start",
        "streak_end",
        seconds_between("streak_start", "streak_end").alias("duration_seconds"),
        "reading_count",
        "avg_humidity",
        "peak_humidity",
    )


def pooled_runs(staged: DataFrame) -> DataFrame:
    """Return every high-humidity run and its starting row number, treating all readings as one series in local time."""
    readings = _select_series_columns(staged, "read_at_local")
    series = Series.of(readings, None, "read_at_local")
    numbered = with_row_number(readings, series, "reading_no", _TIEBREAK_COLUMNS)
    return _find_high_humidity_runs(
        numbered, series, lit(True), also={"first_reading_no": (F.min, "reading_no")}
    ).select(
        "first_reading_no",
        "run_start",
        "run_end",
        "reading_count",
        "avg_humidity",
        "peak_humidity",
    )


def _select_series_columns(
    staged: DataFrame, time_column: str, *keys: str
) -> DataFrame:
    return staged.select(
        *keys,
        time_column,
        interval_between(time_column, "read_at_utc").alias("behind_utc"),
        "humidity_percent"
    )


def _find_streaks(
    staged: DataFrame,
    time_column: str,
    run_filter: Column,
    max_gap: timedelta | None = None,
) -> DataFrame:
    readings = _select_series_columns(staged, time_column, "sensor_id")
    runs = _find_high_humidity_runs(
        readings, Series.of(readings, "sensor_id", time_column), run_filter, max_gap
    )
    return runs.withColumnsRenamed(
        {"run_start": "streak_start", "run_end": "streak_end"}
    )


def _find_high_humidity_runs(
    staged: DataFrame,
    series: Series,
    run_filter: Column,
    max_gap: timedelta | None = None,
    also: Aggregations | None = None,
) -> DataFrame:
    aggregations = {
        "reading_count": (F.sum, lit(1)),
        "humidity_sum": (F.sum, widen_for_sum("humidity_percent")),
        "peak_humidity": (F.max, "humidity_percent"),
        **(also or {}),
    }
    flagged = staged.withColumn("is_high", col("humidity_percent") >= HIGH_HUMIDITY)
    is_high = col("is_high")
    runs = find_runs(
        flagged,
        series,
        ["is_high"],
        aggregations,
        _TIEBREAK_COLUMNS,
        max_gap,
        keep=is_high & run_filter,
        only=is_high,
    )
    return runs.withColumn(
        "avg_humidity", rounded_ratio("humidity_sum", "reading_count")
    )
