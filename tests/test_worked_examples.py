"""Tests for reports on small inputs, with expected results calculated by hand rather than by SQL."""

from datetime import date, datetime

import pytest

from hygrolake.functions.times import TICK
from hygrolake.plans import (
    coverage,
    distributions,
    export,
    lake_audits,
    marts,
    panel_requests,
    panels,
    staging,
)
from hygrolake.sources.logger_stores import LoggerStores
from hygrolake.sources.marks import parse_watermarks
from tests import fleet
from tests.rows import (
    DAY,
    HOUR,
    MINUTE,
    NOON,
    Poll,
    create_df,
    make_logger_file,
    reading,
)


@pytest.fixture
def staged(spark):
    return lambda *rows: staging.stage_readings(create_df(spark, rows))


def values(df, *columns):
    return sorted(df.select(*columns).collect())


def test_timeseries_switches_from_raw_to_daily_resolution_beyond_thirty_days(
    spark, staged
):
    staged_df = staged(
        reading(NOON - HOUR, 40.0), reading(NOON, 50.0), reading(NOON + HOUR, 90.0)
    )
    requests_df = create_df(
        spark,
        [(1, 1, NOON - 30 * DAY, NOON), (2, 1, NOON - 30 * DAY - TICK, NOON)],
        "panel_requests",
    )
    points_df = panel_requests.timeseries(
        staged_df, marts.daily_summary(staged_df), requests_df
    )
    assert values(
        points_df, "request_id", "resolution", "point_time", "humidity_percent"
    ) == [
        (1, "raw", NOON - HOUR, 40),
        (1, "raw", NOON, 50),
        (2, "daily", datetime(2024, 6, 10), 60),
    ]


def test_age_truncates_toward_zero_and_freshness_turns_red_at_two_hours(spark):
    rows = [
        reading(NOON - age * MINUTE, sensor_id=i)
        for i, age in enumerate([-1.5, 119.99, 120])
    ]
    freshness_df = panels.freshness_and_total(create_df(spark, rows), NOON)
    assert values(freshness_df, "age_minutes", "freshness_band") == [
        (-1, "green"),
        (119, "green"),
        (120, "red"),
    ]


def test_resample_interpolates_only_gaps_up_to_two_hours(staged):
    humidity_by_minute = {0: 38.0, 29: 42.0, 120: 60.0, 270: 50.0}
    staged_df = staged(
        *(
            reading(NOON + minutes * MINUTE, humidity)
            for minutes, humidity in humidity_by_minute.items()
        )
    )
    slots = sorted(coverage.resample(staged_df).collect())

    assert [row.reading_count for row in slots] == [2, 0, 0, 0, 1, 1]
    assert [row.humidity_percent for row in slots] == [40, 45, 50, 55, 60, 50]


def test_time_in_band_is_capped_at_two_hours_per_reading(staged):
    bands_df = coverage.time_in_bands(
        staged(
            reading(NOON, 49.0), reading(NOON + HOUR, 65.0), reading(NOON + DAY, 75.0)
        )
    )
    durations = values(
        bands_df.where("measure = 'humidity_percent'"), "band", "held_seconds"
    )
    assert durations == [("green", 3600), ("orange", 7200), ("red", 0)]


def test_calendar_includes_empty_day_with_dst_adjusted_slot_count(staged):
    timestamps = [
        datetime(2024, 3, 9, 17),
        datetime(2024, 3, 9, 17, 29),
        datetime(2024, 3, 11, 17),
    ]
    calendar_df = coverage.calendar_heatmap(
        staged(*map(reading, timestamps)), NOON.date()
    )
    assert values(
        calendar_df,
        "day",
        "week_start",
        "reading_count",
        "slots_filled",
        "slots_expected",
    ) == [
        (date(2024, 3, 9), date(2024, 3, 4), 2, 1, 48),
        (date(2024, 3, 10), date(2024, 3, 4), 0, 0, 46),
        (date(2024, 3, 11), date(2024, 3, 11), 1, 1, 48),
    ]


def test_box_plot_counts_only_values_beyond_iqr_fences_as_outliers(staged):
    staged_df = staged(
        *(
            reading(NOON, humidity)
            for humidity in [24.99, 40.0, 42.0, 44.0, 46.0, 50.0, 51.0, 65.0]
        )
    )
    stats = (
        distributions.monthly_box_plots(staged_df)
        .where("measure = 'humidity_percent'")
        .first()
    )
    assert (
        stats.whisker_low,
        stats.p25,
        stats.median,
        stats.p75,
        stats.whisker_high,
    ) == (40, 40, 44, 50, 65)
    assert stats.outlier_count == 1


def test_duplicate_rows_do_not_flag_sensor_as_stuck(spark):
    rows_with_duplicate = [reading(NOON), reading(NOON), reading(NOON + 3 * HOUR)]
    stuck_rows = [reading(NOON + hours * HOUR, sensor_id=2) for hours in (0, 1, 3)]
    assert coverage.find_stuck_runs(
        create_df(spark, rows_with_duplicate + stuck_rows)
    ).collect() == [(2, NOON, NOON + 3 * HOUR, 3, 20, 50)]


def test_single_failed_poll_is_not_an_outage_even_if_duplicated(spark):
    errors = ["timeout", None, "timeout", "", None]
    polls = [
        Poll(i, 1, NOON + i * HOUR, error_text=error) for i, error in enumerate(errors)
    ]
    outages_df = coverage.poll_failure_runs(
        create_df(spark, [polls[0], *polls], "sensor_polls")
    )
    assert outages_df.collect() == [
        (1, NOON + 2 * HOUR, NOON + 3 * HOUR, NOON + 4 * HOUR, 2)
    ]


def test_only_well_formed_watermarks_are_parsed(spark):
    watermarks_df = parse_watermarks(
        create_df(spark, fleet.export_marks(), "export_marks")
    ).dropna()
    assert dict(watermarks_df.collect()) == {
        fleet.BUSY: datetime(2024, 11, 4, microsecond=500_000),
        fleet.SEASONAL: fleet.DST_START,
        fleet.UNKNOWN_SENSOR_ID: datetime(2024, 11, 1),
    }


def test_nightly_export_misses_late_readings_behind_watermark(spark):
    redelivered = reading(NOON, inserted_at=NOON + DAY)
    late = reading(NOON - 6 * HOUR, inserted_at=NOON + DAY)
    readings_df = create_df(
        spark,
        [
            reading(NOON),
            reading(NOON - HOUR, inserted_at=NOON + HOUR),
            redelivered,
            late,
        ],
    )

    assert values(
        export.find_missed_readings(readings_df), "read_at", "has_exported_twin"
    ) == [(late.read_at, False), (NOON, True)]
    with_duplicate_df = readings_df.union(create_df(spark, [late]))
    assert export.overlap_backtest(with_duplicate_df, [0, 6, 7]).collect() == [
        (0, 0, 1),
        (6, 0, 1),
        (7, 1, 0),
    ]


def test_skipped_file_is_recovered_only_when_its_month_partition_is_rebuilt(spark):
    uploads = [
        ("2024-06", "b", 0),
        ("2024-06", "a", 1),
        ("2024-05", "z", 1),
        ("2024-06", "c", 3),
    ]
    files = [
        make_logger_file(month, name, uploaded_at=NOON + days * DAY)
        for month, name, days in uploads
    ]
    skipped_df = lake_audits.find_skipped_files(
        LoggerStores.from_table(create_df(spark, files, "bronze_files"))
    )
    assert values(skipped_df, "object_key", "recovered_on") == [
        (files[2].object_key, None),
        (files[1].object_key, date(2024, 6, 13)),
    ]
