"""Batch processing of dashboard requests in a single job.

A request selects one sensor from `range_from` to `range_to`, inclusive. Short ranges return
individual readings and long ranges return daily means. Daily rows are timestamped at midnight.
A range that is reversed or has a null bound matches no rows.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    least,
    lit,
    stack,
    try_divide,
    when,
    zeroifnull,
)

from hygrolake.functions.columns import alias_columns
from hygrolake.functions.measures import widen_for_sum
from hygrolake.functions.times import (
    EPOCH,
    TICK,
    day_of,
    interval_between,
    timestamp_ntz_literal,
    start_of_day,
    to_local,
    to_utc,
)
from hygrolake.operators.joins import range_join
from hygrolake.plans import marts, panels
from hygrolake.plans.marts import CHART_MEASURES
from hygrolake.plans.panels import Resolution
from hygrolake.sources.scratch import materialize

_RANGE_COLUMNS = ("range_from", "range_to")

# Range join bucket sizes: a typical range spans several buckets, so each point has few false-positive candidates.
_READING_BUCKET = timedelta(days=1)
_DAY_BUCKET = timedelta(days=16)


def timeseries(staged: DataFrame, daily: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the temperature and humidity time series for each request's range."""
    readings, days = _get_chart_points(staged, daily, requests)
    keys = ["request_id", "sensor_id"]
    return panels.format_timeseries(readings, Resolution.RAW, *keys).union(
        panels.format_timeseries(days, Resolution.DAILY, *keys)
    )


def rolling_averages(
    staged: DataFrame, daily: DataFrame, requests: DataFrame
) -> DataFrame:
    """Compute moving averages per request. Requests for high-volume sensors are chunked like any long series."""
    readings, days = _get_chart_points(staged, daily, requests)
    raw_averages = panels.compute_moving_averages(
        materialize(readings.drop("sensor_id")), Resolution.RAW, "request_id"
    )
    return raw_averages.union(
        panels.compute_moving_averages(days, Resolution.DAILY, "request_id")
    )


def daily_ranges(daily: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the daily minimum, mean and maximum over each request's range, regardless of its length."""
    bands = panels.format_daily_ranges(daily)
    return (
        _join_to_requests(bands, requests, _DAY_BUCKET)
        .select("request_id", *bands.columns)
        .drop("point_time")
    )


def timeseries_legend(staged: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute the count, minimum, maximum and mean of the points that `timeseries` returns for each request.

    The points themselves are never built. Short ranges use daily totals for their interior days,
    and individual readings only for the first and last day.
    """
    short_requests, long_requests = _split_by_range_length(requests)
    partial_days, full_days = _split_partial_and_full_days(short_requests)
    day_ranges = full_days.withColumn("is_short", lit(True)).unionByName(
        long_requests.withColumn("is_short", lit(False))
    )
    daily = marts.with_means(marts.daily_totals(staged)).withColumn(
        "point_time", start_of_day("day")
    )
    point_totals = _single_point_totals(
        {prefix: f"{prefix}_avg" for prefix in CHART_MEASURES}
    )
    day_exprs = {
        name: when(col("is_short"), col(name)).otherwise(expr)
        for name, expr in point_totals.items()
    }
    day_totals = _join_to_requests(daily, day_ranges, _DAY_BUCKET).select(
        "request_id", *alias_columns(day_exprs)
    )
    reading_totals = _join_readings_to_requests(staged, partial_days).select(
        "request_id", *alias_columns(_single_point_totals(CHART_MEASURES))
    )

    legend = {"point_count": zeroifnull("reading_count")}
    for prefix in CHART_MEASURES:
        legend[f"{prefix}_min"] = col(f"{prefix}_min").cast("double")
        legend[f"{prefix}_max"] = col(f"{prefix}_max").cast("double")
        legend[f"{prefix}_mean"] = try_divide(
            col(f"{prefix}_sum").cast("double"), f"{prefix}_count"
        )
    return (
        day_totals.union(reading_totals)
        .unionByName(requests.select("request_id"), allowMissingColumns=True)
        .groupBy("request_id")
        .agg(*marts.merge_aggregates(CHART_MEASURES))
        .select("request_id", *alias_columns(legend))
    )


def _split_by_range_length(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    length = interval_between(*_RANGE_COLUMNS)
    is_short = length.between(timedelta(0), panels.MAX_RAW_RANGE)
    return requests.where(is_short), requests.where(length > panels.MAX_RAW_RANGE)


def _join_to_requests(
    points: DataFrame, requests: DataFrame, bucket_size: timedelta
) -> DataFrame:
    return range_join(
        points, requests, ["sensor_id"], "point_time", _RANGE_COLUMNS, bucket_size
    ).drop(*_RANGE_COLUMNS)


def _join_readings_to_requests(staged: DataFrame, requests: DataFrame) -> DataFrame:
    """Join readings to requests, pushing down their overall time range so recent ranges scan only recent files."""
    start, end = requests.agg(F.min("range_from"), F.max("range_to")).first()
    in_range = staged.where(
        col("read_at_utc").between(
            timestamp_ntz_literal(start or EPOCH), timestamp_ntz_literal(end or EPOCH)
        )
    )
    return _join_to_requests(panels.raw_points(in_range), requests, _READING_BUCKET)


def _get_chart_points(
    staged: DataFrame, daily: DataFrame, requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return raw points for short-range requests and daily points for long-range requests."""
    short_requests, long_requests = _split_by_range_length(requests)
    return _join_readings_to_requests(staged, short_requests), _join_to_requests(
        panels.day_points(daily), long_requests, _DAY_BUCKET
    )


def _single_point_totals(columns_by_prefix: Mapping[str, str]) -> dict[str, Column]:
    """Build the `daily_totals` columns for a single point, given the value column for each prefix."""
    totals = {"reading_count": lit(1)}
    for prefix, column in columns_by_prefix.items():
        totals[f"{prefix}_min"] = totals[f"{prefix}_max"] = col(column)
        totals[f"{prefix}_sum"] = widen_for_sum(column)
        totals[f"{prefix}_count"] = isnotnull(column).cast("int")
    return totals


def _split_partial_and_full_days(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ranges into their parts on the first and last local day, and a range of midnights for the days between."""
    keys = ["request_id", "sensor_id"]
    second_day = day_of(to_local("range_from")) + 1
    last_day = day_of(to_local("range_to"))
    first_day_bounds = [
        col("range_from"),
        least("range_to", to_utc(start_of_day(second_day)) - TICK),
    ]
    last_day_bounds = [
        to_utc(start_of_day(greatest(second_day, last_day))),
        col("range_to"),
    ]
    partial_days = requests.select(
        *keys, stack(lit(2), *first_day_bounds, *last_day_bounds).alias(*_RANGE_COLUMNS)
    )
    full_days = requests.select(
        *keys, start_of_day(second_day), start_of_day(last_day - 1)
    ).toDF(*keys, *_RANGE_COLUMNS)
    return partial_days, full_days
