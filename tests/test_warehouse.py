"""Tests for building, validating and serving the marts, using inputs small enough to verify by hand."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error

from hygrolake.plans import dashboard, marts, quality, staging, streaks
from hygrolake.plans.incremental import IncrementalDailyMart
from hygrolake.plans.warehouse import MARTS, STAGING, BuildError, Mart, Warehouse
from hygrolake.sources.marks import ProgressStore
from hygrolake.sources.publishing import Catalog
from hygrolake.sources.storage import overwrite_table
from tests import fleet
from tests.comparison import assert_same_rows
from tests.rows import DAY, HOUR, NOON, read_data_files, create_df, reading
from tests.stops import stopping_at

TODAY = NOON.date()


def test_every_reading_is_either_staged_or_rejected(spark):
    readings_df = create_df(spark, fleet.readings())
    assert staging.stage_readings(readings_df).count() + staging.get_rejected_readings(
        readings_df
    ).count() == len(fleet.readings())


def test_dst_end_day_has_25_hours(spark):
    hourly_rows = [reading(fleet.DST_END + hours * HOUR) for hours in range(-30, 30)]
    counts = {
        row.day: row.reading_count
        for row in marts.daily_summary(
            staging.stage_readings(create_df(spark, hourly_rows))
        ).collect()
    }
    assert (counts[date(2024, 11, 2)], counts[date(2024, 11, 3)]) == (24, 25)


def test_mart_streak_ends_only_on_valid_reading_below_threshold(spark):
    humidities = [60.0, 655.35, 59.995, 70.0, 59.99, 80.0]
    rows = [
        reading(NOON + days * DAY, humidity) for days, humidity in enumerate(humidities)
    ]
    start = NOON - 4 * HOUR
    assert streaks.longest_streaks(
        staging.stage_readings(create_df(spark, rows))
    ).collect() == [
        (1, start, start + 3 * DAY, 90, Decimal("1.5"), Decimal("63.33"), 70, 3, 1)
    ]


def test_build_overwrites_marts_and_publishes_staging_view(spark, tmp_path):
    for humidity in (40.0, 45.0):
        Warehouse(create_df(spark, [reading(NOON, humidity)]), str(tmp_path)).build(
            TODAY, ["extreme_days"]
        )

    assert [
        row.humidity_avg
        for row in spark.read.parquet(str(tmp_path / "extreme_days")).collect()
    ] == [45] * 3
    assert spark.sql(f"SELECT humidity_percent FROM {STAGING}").collect() == [(45,)]
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "daily_summary",
        "extreme_days",
    ]


def test_failed_mart_blocks_only_downstream_marts_and_its_own_tests(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setitem(
        MARTS,
        "daily_summary",
        Mart(STAGING, lambda staged_df, _: staged_df.select("no_such_column")),
    )
    warehouse = Warehouse(create_df(spark, [reading(NOON)]), str(tmp_path))

    with pytest.raises(BuildError) as exc_info:
        warehouse.build(TODAY)
    report = quality.run_data_tests(warehouse, NOON)

    assert (list(exc_info.value.failed), exc_info.value.skipped) == (
        ["daily_summary"],
        ["extreme_days"],
    )
    assert warehouse.model("hourly_profile").count() == 1
    statuses = {(row.model, row.status) for row in report.rows.collect()}
    assert statuses == {
        (STAGING, "pass"),
        ("monthly_summary", "pass"),
        ("daily_summary", "error"),
    }
    assert not report.passed


@pytest.mark.parametrize("schema", [None, "rebuilt_marts"])
def test_runtime_failure_during_rebuild_preserves_existing_mart(
    spark, tmp_path, schema
):
    def build_mart(readings_df):
        Warehouse.at(readings_df, str(tmp_path), schema).build(TODAY, ["daily_summary"])

    def read_humidity_averages():
        session = spark.newSession()
        mart_df = (
            session.table(f"{schema}.daily_summary")
            if schema
            else session.read.parquet(str(tmp_path / "daily_summary"))
        )
        return [row.humidity_avg for row in mart_df.collect()]

    build_mart(create_df(spark, [reading(NOON, 40.0)]))
    updated_df = create_df(spark, [reading(NOON, 45.0)])
    with pytest.raises(BuildError):
        build_mart(
            updated_df.repartition(2).withColumn(
                "temperature_f", raise_error("sensor_id").cast("double")
            )
        )
    assert read_humidity_averages() == [40]
    build_mart(updated_df)
    assert read_humidity_averages() == [45]


def test_published_table_allows_schema_changes_and_retains_two_directories(
    spark, tmp_path
):
    catalog = Catalog(spark, "changing_marts", str(tmp_path))
    for column_name in ("first", "second", "third"):
        catalog.publish("numbers", spark.range(2).toDF(column_name))
    assert sorted(
        row.third
        for row in spark.newSession().table("changing_marts.numbers").collect()
    ) == [0, 1]
    assert sorted(path.name for path in (tmp_path / "numbers").iterdir()) == ["0", "1"]


def test_mart_is_sorted_by_sensor_and_key_across_files(session_with, tmp_path):
    spark = session_with({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    Warehouse(create_df(spark, fleet.readings()), str(tmp_path)).build(
        TODAY, ["daily_summary"]
    )
    files = sorted(tmp_path.glob("daily_summary/part-*"))
    keys = [
        (row["sensor_id"], row["day"])
        for file in files
        for row in pq.read_table(file).to_pylist()
    ]
    assert keys == sorted(keys) and len(files) > 1


def test_charts_are_written_with_labels_as_column_names(spark, tmp_path):
    warehouse = Warehouse(
        create_df(spark, [reading(NOON, 60.0), reading(NOON - HOUR, 40.0)]),
        str(tmp_path / "marts"),
    )
    dashboard.write_labelled_charts(
        warehouse.build(TODAY, ["daily_summary"]), NOON - DAY, NOON, str(tmp_path)
    )
    assert pq.read_table(tmp_path / "05_timeseries").to_pydict() == {
        "sensor_id": [1, 1],
        "point_time": [NOON - HOUR, NOON],
        "Temperature (°F)": [68, 68],
        "Humidity (%)": [40, 60],
    }


def test_data_tests_count_violations_in_stored_tables(spark, tmp_path):
    keys = [(1, TODAY), (1, TODAY), (1, TODAY), (2, TODAY), (2, None), (2, None)]
    daily_df = overwrite_table(
        create_df(spark, keys, "sensor_id bigint, day date"),
        str(tmp_path / "daily_summary"),
    )
    overwrite_table(
        create_df(spark, keys[2:4], "sensor_id bigint, month date"),
        str(tmp_path / "monthly_summary"),
    )
    readings_df = create_df(
        spark, [reading(NOON, temperature_f=9999.0), reading(NOON - 3 * HOUR)]
    )

    report = quality.run_data_tests(Warehouse(readings_df, str(tmp_path)), NOON)

    assert report.rows.count() == 10 and not report.passed
    assert_same_rows(
        report.rows.where(col("status") == "fail").select(
            "column_name", "test_name", "failures"
        ),
        [
            ("day", "not_null", 2),
            ("day", "unique", 1),
            ("temperature_f", "not_null", 1),
            ("read_at_utc", "no_recent_gaps", 1),
        ],
    )
    with pytest.raises(quality.DataTestError):
        quality.validate_unique_key(daily_df, "day")


def test_null_fails_row_check(spark):
    hours_df = create_df(spark, zip([0, 23, 24, None]), "hour int")
    assert quality.run_row_checks(
        hours_df, {"hour_range": col("hour").between(0, 23)}
    ).collect() == [("hour_range", 4, 2)]


@pytest.mark.parametrize(
    ("now", "passed"), [(NOON + 7 * DAY, False), (NOON + 7 * DAY + HOUR, True)]
)
def test_downtime_check_uses_seven_day_lookback(spark, tmp_path, now, passed):
    staged_df = staging.stage_readings(
        create_df(spark, [reading(NOON + hours * HOUR) for hours in (0, 3, 5)])
    )
    assert quality.check_downtime(staged_df, now, str(tmp_path)).passed is passed


def test_incremental_load_interrupted_before_saving_progress_does_not_double_count(
    spark, tmp_path
):
    mart = IncrementalDailyMart(spark, str(tmp_path))
    first_snapshot = [reading(NOON - 30 * DAY), reading(NOON, 40.0)]
    second_snapshot = [
        *first_snapshot,
        reading(NOON, 50.0, inserted_at=NOON + DAY),
        reading(NOON + DAY),
    ]
    third_snapshot = [*second_snapshot, reading(NOON, 90.0, inserted_at=NOON + 2 * DAY)]
    mart.load(create_df(spark, first_snapshot))
    may_partition = Path(mart.table.path, "year=2024", "month=05")
    may_files = read_data_files(may_partition)

    with stopping_at(ProgressStore, "save"):
        mart.load(create_df(spark, second_snapshot))
    loaded_rows = sorted(mart.load(create_df(spark, third_snapshot)).collect())

    assert [row.merge_action for row in loaded_rows] == ["kept", "updated", "inserted"]
    assert read_data_files(may_partition) == may_files
    full_refresh_df = marts.daily_summary(
        staging.stage_readings(create_df(spark, third_snapshot))
    )
    assert_same_rows(
        mart.load(create_df(spark, third_snapshot)).drop("merge_action"),
        full_refresh_df,
    )


def test_dashboard_refresh_overwrites_all_panels_and_respects_time_range(
    spark, tmp_path
):
    rows = [
        reading(NOON - DAY, 40.0, 10.0),
        reading(NOON - HOUR, 60.0, 20.0),
        reading(NOON, 80.0, 30.0),
    ]
    warehouse = Warehouse(create_df(spark, rows), str(tmp_path / "marts")).build(
        TODAY, dashboard.DASHBOARD_MARTS
    )
    now = NOON + 2 * HOUR
    output_path = str(tmp_path / "panels")

    def read_panel(name, *columns):
        return sorted(
            spark.read.parquet(f"{output_path}/{name}").select(*columns).collect()
        )

    dashboard.refresh_dashboard(warehouse, now, output_path)
    assert read_panel(
        "01_current_temperature", "temperature_f", "temperature_band"
    ) == [(86, "orange")]
    assert read_panel("02_current_humidity", "humidity_percent", "humidity_band") == [
        (80, "red")
    ]
    assert read_panel("03_freshness", "age_minutes", "freshness_band") == [(120, "red")]
    assert read_panel("04_total_readings", "total_readings") == [(3,)]
    assert read_panel("05_timeseries", "resolution", "humidity_percent") == [
        ("daily", 40),
        ("daily", 70),
    ]
    assert read_panel("06_rolling_averages", "humidity_7d") == [(40,), (55,)]
    assert read_panel("07_daily_temperature", "temp_f_min", "temp_f_max") == [
        (50, 50),
        (68, 86),
    ]
    assert read_panel(
        "08_daily_humidity", "humidity_min", "humidity_avg", "humidity_max"
    ) == [(40, 40, 40), (60, 70, 80)]
    seven_am = datetime(2024, 6, 1, 7)
    eight_am = datetime(2024, 6, 1, 8)
    assert read_panel("09_temperature_heatmap", "cell_time", "temp_f_avg") == [
        (seven_am, 68),
        (eight_am, 68),
    ]
    assert read_panel("10_humidity_heatmap", "cell_time", "humidity_avg") == [
        (seven_am, 60),
        (eight_am, 60),
    ]
    assert read_panel("11_coldest_days", "rank", "day") == [
        (1, TODAY - DAY),
        (2, TODAY),
    ]
    assert read_panel("12_most_humid_days", "rank", "day") == [
        (1, TODAY),
        (2, TODAY - DAY),
    ]
    assert read_panel("13_longest_streaks", "duration_hours", "avg_humidity") == [
        (1, 70)
    ]

    dashboard.refresh_dashboard(warehouse, now, output_path, range_from=now - 30 * DAY)
    assert read_panel("06_rolling_averages", "resolution", "humidity_7d") == [
        ("raw", 40),
        ("raw", 50),
        ("raw", 60),
    ]
