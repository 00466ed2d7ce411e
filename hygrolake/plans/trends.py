"""Moving averages of temperature and humidity over windows of readings, days and elapsed time."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    isnotnull,
    least,
    lit,
    try_divide,
    zeroifnull,
)

from hygrolake.functions.columns import ColumnOrName, alias_columns
from hygrolake.functions.measures import hundredths
from hygrolake.operators.series import Series
from hygrolake.operators.windows import (
    frame_sums,
    moving_sums,
    bigint_row_number,
    trailing_sums,
    with_row_number,
)
from hygrolake.plans.marts import CHART_MEASURES
from hygrolake.settings import DAY_FRAMES, READING_FRAMES, TIME_FRAMES
from hygrolake.sources.tables import MEASURES

# Humidity is never null after staging, so only temperature needs a non-null count.
_SUM_COLUMNS = ["temp_f_count", "temp_f_sum", "humidity_sum"]


def over_readings(
    points: DataFrame, key: str | None, time: str, number: str
) -> DataFrame:
    """Average the last 336 and 1,440 readings of each series: a week and a month at the assumed sampling interval.

    The `number` column holds the row number, ordered by time, then temperature with nulls last, then humidity.
    """
    series = Series.of(points, key, time)
    tiebreakers = [desc("temp_f_count"), "temp_f_sum", "humidity_sum"]
    sums = moving_sums(
        _with_sum_columns(points, *series.keys, time),
        series,
        _SUM_COLUMNS,
        READING_FRAMES,
        number,
        tiebreakers,
    )
    return sums.select(
        *series.keys, number, time, *_frame_mean_columns(READING_FRAMES, number)
    )


def daily_points(daily: DataFrame, time: ColumnOrName = "day") -> DataFrame:
    """Alias the daily averages to the measure column names, so that daily rows can be processed like readings."""
    return daily.select(
        "sensor_id",
        time,
        *(col(f"{prefix}_avg").alias(name) for prefix, name in CHART_MEASURES.items()),
    )


def over_days(points: DataFrame, key: str, time: str, number: str) -> DataFrame:
    """Average the last 7 and 30 daily points of each series. One row per day keeps a series small, so it is not split."""
    window = Window.partitionBy(key).orderBy(time)
    sums = _with_sum_columns(points, key, time).withColumns(
        {
            number: bigint_row_number(window),
            **frame_sums(window, _SUM_COLUMNS, DAY_FRAMES),
        }
    )
    return sums.select(key, number, time, *_frame_mean_columns(DAY_FRAMES, number))


def time_based_moving_averages(staged: DataFrame) -> DataFrame:
    """Compute trailing 7-day and 30-day averages per sensor and timestamp, regardless of sampling interval or gaps."""
    series = Series.of(staged, "sensor_id", "read_at_utc", TIME_FRAMES.values())
    sum_inputs = _with_sum_columns(staged, "sensor_id", "read_at_utc").withColumn(
        "count", lit(1)
    )
    counts = {label: col(f"count_{label}") for label in TIME_FRAMES}
    sums = trailing_sums(sum_inputs, series, ["count", *_SUM_COLUMNS], TIME_FRAMES)
    return sums.select(
        "sensor_id", "read_at_utc", *counts.values(), *_mean_columns(counts)
    )


def with_global_index(staged: DataFrame) -> DataFrame:
    """Number all staged readings consecutively from 1, ordered by time across all sensors."""
    readings = staged.select("sensor_id", "read_at_utc", *MEASURES)
    tiebreakers = ["sensor_id", *(asc_nulls_last(measure) for measure in MEASURES)]
    numbered = with_row_number(
        readings, Series.of(readings, None, "read_at_utc"), "reading_no", tiebreakers
    )
    return numbered.select("reading_no", *readings.columns)


def _with_sum_columns(points: DataFrame, *passthrough_columns: str) -> DataFrame:
    return points.select(
        *passthrough_columns,
        isnotnull("temperature_f").cast("int").alias("temp_f_count"),
        zeroifnull(hundredths("temperature_f")).alias("temp_f_sum"),
        hundredths("humidity_percent").alias("humidity_sum"),
    )


def _mean_columns(row_counts: Mapping[str, Column]) -> list[Column]:
    """Build the `temp_f_<label>` and `humidity_<label>` averages from each window frame's sums and row count."""
    temperatures = {
        f"temp_f_{label}": try_divide(
            f"temp_f_sum_{label}", 100.0 * col(f"temp_f_count_{label}")
        )
        for label in row_counts
    }
    humidities = {
        f"humidity_{label}": col(f"humidity_sum_{label}") / (100.0 * row_count)
        for label, row_count in row_counts.items()
    }
    return alias_columns(temperatures | humidities)


def _frame_mean_columns(frames: Mapping[str, int], number: str) -> list[Column]:
    return _mean_columns(
        {label: least(number, lit(length)) for label, length in frames.items()}
    )
