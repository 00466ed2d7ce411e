"""Compare column expressions with plain Python reference results."""

import math
import random
from datetime import UTC, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from hygrolake.functions import measures, times
from hygrolake.functions.exact_mean import ExactMean
from hygrolake.functions.times import EPOCH, TICK
from hygrolake.settings import LOCAL_ZONE, TEMPERATURE_BANDS
from tests.fleet import DST_END, DST_START
from tests.rows import HOUR, MINUTE, NOON, create_df


def apply_column_function(spark, function, values, data_type="double"):
    df = create_df(spark, enumerate(values), f"id int, value {data_type}").repartition(
        2
    )
    return [
        result for _, result in sorted(df.select("id", function("value")).collect())
    ]


def test_two_places_rounds_shortest_decimal_repr_half_up(spark):
    rng = random.Random(1)
    midpoints = [
        float(Decimal(10 * rng.randrange(-99_999, 99_999) + 5) / 1000)
        for _ in range(3000)
    ]
    neighbours = [
        math.nextafter(midpoint, direction)
        for midpoint in midpoints
        for direction in (-math.inf, math.inf)
    ]
    values = [0.0, 2.675, -1.005, 0.29, 1e-300, 999.994, *midpoints, *neighbours]

    expected = [
        Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for value in values
    ]
    assert apply_column_function(spark, measures.two_places, values) == expected


def test_two_places_returns_null_for_missing_or_out_of_range_values(spark):
    invalid_values = [None, math.nan, math.inf, -math.inf, 999.995, -999.995, 1e308]
    assert apply_column_function(spark, measures.two_places, invalid_values) == [
        None
    ] * len(invalid_values)


def test_hundredths_conversion_round_trips_all_values(spark):
    hundredths_df = spark.range(-99_999, 100_000)
    assert hundredths_df.where(
        measures.hundredths(measures.from_hundredths("id")) != col("id")
    ).isEmpty()


@pytest.mark.parametrize(
    ("ones", "rows", "mean"), [(1, 2, "0.01"), (10_000, 20_001, "0.00")]
)
@pytest.mark.parametrize("sign", [1, -1])
def test_mean_is_rounded_only_once(spark, ones, rows, mean, sign):
    df = spark.range(rows).select(
        measures.from_hundredths((col("id") < ones).cast("int") * sign).alias("value")
    )
    assert df.agg(measures.rounded_mean("value")).first()[0] == sign * Decimal(mean)


def test_band_lower_bound_is_inclusive(spark):
    colours = apply_column_function(
        spark,
        lambda value: measures.classify_band(value, TEMPERATURE_BANDS),
        [None, -5, 49.99, 50, 85, 95],
    )
    assert colours == [None, "blue", "blue", "green", "orange", "red"]


@pytest.mark.parametrize("session_zone", ["UTC", LOCAL_ZONE, "Asia/Kathmandu"])
def test_time_functions_are_independent_of_session_time_zone(
    session_with, session_zone
):
    spark = session_with({"spark.sql.session.timeZone": session_zone})
    boundaries = [DST_START, DST_END, EPOCH]
    timestamps = [
        boundary + step * 30 * MINUTE - ticks * TICK
        for boundary in boundaries
        for step in range(-12, 4)
        for ticks in (0, 1)
    ]

    def apply_time_functions(column):
        return struct(
            times.to_local(column),
            times.to_epoch_micros(column),
            times.slot_start(times.slot(column, HOUR), HOUR),
        )

    assert apply_column_function(
        spark, apply_time_functions, timestamps, "timestamp_ntz"
    ) == [
        (
            timestamp.replace(tzinfo=UTC)
            .astimezone(ZoneInfo(LOCAL_ZONE))
            .replace(tzinfo=None),
            (timestamp - EPOCH) // TICK,
            timestamp.replace(minute=0, second=0, microsecond=0),
        )
        for timestamp in timestamps
    ]


def test_timezone_aware_literal_is_converted_to_utc(spark):
    noon_utc_plus_2 = NOON.replace(tzinfo=timezone(timedelta(hours=2)))
    assert spark.range(1).select(times.timestamp_ntz_literal(noon_utc_plus_2)).first()[
        0
    ] == datetime(2024, 6, 10, 10)


@pytest.mark.parametrize(
    "values",
    [[0.1] * 1000, [1e16, 55.25, -1e16], [1.7e308, 1.7e308], [54.9, 55.1] * 500],
)
def test_exact_mean_returns_nearest_double(spark, values):
    exact_mean = ExactMean(max(map(abs, values)))
    sums = [
        F.sum(amount).alias(name)
        for name, amount in exact_mean.amounts("value").items()
    ]
    mean = (
        create_df(spark, zip(values), "value double")
        .agg(*sums)
        .select(exact_mean.mean())
        .first()[0]
    )
    assert mean == float(sum(map(Fraction, values)) / len(values))
