"""Tests for approximate queries: exact columns must match, and estimates must stay within their error bounds."""

import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, expr

from hygrolake.plans import lake_audits, marts, staging
from tests.comparison import SNAPSHOTS
from tests.rows import NOON, create_df, reading

parametrize_snapshots = pytest.mark.parametrize("tables", SNAPSHOTS)


def assert_within_rank_error(estimate, values, quantile, error):
    rank_bounds = (
        math.floor((quantile - error) * len(values)),
        math.ceil((quantile + error) * len(values)) + 1,
    )
    low, high = (values[min(max(rank, 1), len(values)) - 1] for rank in rank_bounds)
    assert low <= estimate <= high


def assert_summary_stats_match(row, prefix, values):
    stats = [
        row[f"{prefix}_{name}"]
        for name in ("min", "p25", "median", "p75", "max", "avg")
    ]
    if not values:
        assert stats == [None] * 6
        return
    minimum, *quartiles, maximum, mean = stats
    assert (minimum, maximum) == (values[0], values[-1])
    assert mean == (sum(values) / len(values)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    assert quartiles == sorted(quartiles)
    for estimate, quantile in zip(quartiles, (0.25, 0.5, 0.75)):
        assert_within_rank_error(estimate, values, quantile, error=0.01)


@parametrize_snapshots
def test_monthly_summary(snapshots, tables):
    rows = {
        (row.sensor_id, row.month): row
        for row in snapshots[tables].query("monthly_summary").collect()
    }
    expected_rows = snapshots[tables].over_staged(
        "SELECT sensor_id, month, list(f ORDER BY f) FILTER (f IS NOT NULL), list(h ORDER BY h)"
        " FROM staged GROUP BY ALL"
    )

    assert len(rows) == len(expected_rows)
    for sensor_id, month, temperatures, humidities in expected_rows:
        row = rows[sensor_id, month]
        assert (row.month_label, row.reading_count) == (
            f"{month:%Y-%m}",
            len(humidities),
        )
        assert_summary_stats_match(row, "temp_f", temperatures)
        assert_summary_stats_match(row, "humidity", humidities)


def test_quartiles_of_large_month_across_many_partitions(spark):
    rng = random.Random(2)
    values = sorted(
        Decimal(int(10_000 * rng.random() ** 3)) / 100 for _ in range(40_000)
    )
    readings_df = create_df(
        spark, [reading(NOON, float(value)) for value in values]
    ).repartition(16)
    assert_summary_stats_match(
        marts.monthly_summary(staging.stage_readings(readings_df)).first(),
        "humidity",
        values,
    )


@parametrize_snapshots
def test_arrival_delays(snapshots, tables):
    rows = {
        row.arrival_day: row
        for row in snapshots[tables].query("arrival_delay_percentiles").collect()
    }
    _, expected_rows = snapshots[tables].sql(
        "SELECT inserted_at::DATE, list_sort(list(epoch(inserted_at - read_at)))"
        " FROM readings WHERE read_at IS NOT NULL GROUP BY ALL"
    )

    assert len(rows) == len(expected_rows)
    for day, delays in expected_rows:
        row, delays = rows[day], [round(delay, 6) for delay in delays]
        assert (row.row_count, row.max_seconds) == (len(delays), delays[-1])
        assert row.over_two_hours == sum(delay > 7200 for delay in delays)
        for percentile in (50, 95, 99):
            assert_within_rank_error(
                row[f"p{percentile}_seconds"], delays, percentile / 100, error=0.002
            )


@parametrize_snapshots
def test_partition_sizes(snapshots, tables):
    rows = sorted(snapshots[tables].query("approx_partition_cardinality").collect())
    _, expected_rows = snapshots[tables].sql(
        "SELECT strftime(read_at, '%Y'), strftime(read_at, '%m'), count(*), count(DISTINCT sensor_id),"
        " count(DISTINCT (sensor_id, read_at)) FROM readings WHERE read_at IS NOT NULL GROUP BY ALL ORDER BY ALL"
    )

    assert [row[:3] for row in rows] == [expected[:3] for expected in expected_rows]
    for row, expected in zip(rows, expected_rows):
        assert row[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_partition_sizes_stay_within_error_bounds_at_high_cardinality(spark):
    readings_df = spark.range(600_000).select(
        (col("id") % 100_000).alias("sensor_id"),
        expr(f"TIMESTAMP_NTZ '{NOON}' + INTERVAL 1 HOUR * (id DIV 200000)").alias(
            "read_at"
        ),
    )
    row = lake_audits.partition_sizes(readings_df).first()
    assert (row.approx_sensors, row.approx_distinct_readings) == pytest.approx(
        (100_000, 300_000), rel=0.05
    )
