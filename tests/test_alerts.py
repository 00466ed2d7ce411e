"""Boundary tests for the humidity alert rule."""

import math

import pytest

from hygrolake.functions.times import TICK
from hygrolake.plans import alerts
from hygrolake.plans.alerts import AlertRule
from tests.rows import DAY, HOUR, NOON, create_df, reading


def create_hourly_readings_df(spark, humidities):
    return create_df(
        spark,
        [
            reading(NOON + hours * HOUR, humidity)
            for hours, humidity in enumerate(humidities)
        ],
    )


def collect_hour_offsets(df, column="detected_at"):
    return sorted((row[column] - NOON) / HOUR for row in df.collect())


def test_mean_equal_to_threshold_is_not_a_breach_regardless_of_history(spark):
    history = [1e300, 0.1, 33.3333, 1e-7, -1.7e308] + [55.0] * 20
    means = sorted(
        alerts.rolling_humidity(create_hourly_readings_df(spark, history)).collect()
    )
    assert [(row.avg_humidity, row.is_breach) for row in means[-9:]] == [
        (55.0, False)
    ] * 9


def test_rolling_humidity_emits_rows_for_null_and_nan_readings(spark):
    rows = [
        reading(NOON, 70.0),
        reading(NOON + 12 * HOUR - TICK, None),
        reading(NOON + 12 * HOUR, math.nan),
    ]
    means = sorted(alerts.rolling_humidity(create_df(spark, rows)).collect())
    assert [row[2:] for row in means] == [
        (1, 70.0, True),
        (1, 70.0, True),
        (0, None, False),
    ]


def test_suppressed_breaches_do_not_extend_cooldown(spark):
    assert collect_hour_offsets(
        alerts.humidity_alerts(create_hourly_readings_df(spark, [70.0] * 50))
    ) == [0, 24, 48]


def test_threshold_window_and_cooldown_are_configurable(spark):
    rule = AlertRule(threshold=70, window_hours=2, cooldown_hours=3)
    alerts_df = alerts.humidity_alerts(
        create_hourly_readings_df(spark, [60.0, 80.0, 80.0, 80.0, 20.0, 80.0, 80.0]),
        rule,
    )
    assert collect_hour_offsets(alerts_df) == [2, 6]
    assert sorted(alerts.messages(alerts_df).collect())[0].body == (
        "Humidity averaged 80.0% over the 2 hours up to 2024-06-10 14:00 UTC, above the limit of 70.0%. Look for damp."
    )


def test_rule_rejects_zero_length_window():
    with pytest.raises(ValueError):
        AlertRule(window_hours=0)


def test_failed_delivery_is_retried_on_next_breach(spark):
    outages = [
        (1, NOON, NOON + 2 * HOUR, None),
        (2, NOON + HOUR, NOON + 2 * HOUR, None),
        (3, NOON + DAY, None, None),
    ]
    attempts_df = alerts.delivery_attempts(
        create_hourly_readings_df(spark, [70.0] * 28),
        create_df(spark, outages, "mail_outages"),
    )
    assert collect_hour_offsets(attempts_df.where("delivered"), "attempted_at") == [2]
    assert collect_hour_offsets(attempts_df.where("NOT delivered"), "attempted_at") == [
        0,
        1,
        26,
        27,
    ]
