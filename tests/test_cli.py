"""End-to-end tests for the CLI subcommands, invoked as a scheduler would invoke them."""

import gzip
import json
import shlex

import pytest

from hygrolake.cli import EXIT_DATA_FAILURE, build_parser, main
from tests.rows import (
    DAY,
    HOUR,
    NOON,
    Poll,
    create_df,
    make_logger_file,
    reading,
    write_table,
)

READINGS = [
    reading(NOON - 2 * HOUR, 50.0),
    reading(NOON - HOUR, 70.0),
    reading(NOON, 72.0),
]


@pytest.fixture
def run(spark, tmp_path):
    """Runs a command line in which `@` stands for a folder that holds `readings.parquet`."""
    write_table(tmp_path / "readings.parquet", READINGS, "readings")
    return lambda command: main(
        [arg.replace("@", str(tmp_path)) for arg in shlex.split(command)]
    )


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name, *columns: sorted(
        spark.read.parquet(str(tmp_path / name)).select(*columns).collect()
    )


def test_nightly_pipeline_from_export_to_dashboard(run, stored):
    model_args = (
        "--source @/lake/silver/readings --marts @/lake/marts --now 2024-06-10T12:00"
    )

    assert (
        run(
            "run --source @/readings.parquet --lake @/lake --now 2024-06-10T08:00-04:00"
        )
        == 0
    )
    assert run(f"test {model_args}") == 0
    assert run(f"dashboard {model_args} --output @/panels") == 0
    assert (
        run(
            f"sql {model_args} --output @ 'SELECT max(humidity_avg) AS most FROM daily_summary'"
        )
        == 0
    )

    assert stored("panels/04_total_readings", "total_readings") == [(3,)]
    assert stored("sql_result", "most") == [(64,)]


def test_lake_stages_run_as_separate_commands(run, stored, tmp_path):
    watermarks = [(1, json.dumps({"last_exported_timestamp": "2024-06-10T11:00:00"}))]
    write_table(tmp_path / "marks.parquet", watermarks, "export_marks")
    write_table(
        tmp_path / "files.parquet",
        [make_logger_file("2024-06", "a", "2024-06-10T10:00:00,,,50")],
        "bronze_files",
    )

    run("merge --bronze-table @/files.parquet --lake @/lake")
    run(
        "export --source @/readings.parquet --lake @/lake --marks @/progress --initial-marks @/marks.parquet"
    )
    run("merge --lake @/lake")
    run("backfill --source @/readings.parquet --lake @/lake")
    run("merge --full --bronze-table @/files.parquet --lake @/lake")

    origins = stored("lake/silver/readings", "humidity_percent", "origin")
    assert origins == [(50, "bronze"), (70, "backfill"), (72, "export")]


@pytest.fixture
def shed(spark):
    """Register a standalone logger's readings as the temporary view `shed`."""
    logger_df = (
        create_df(spark, READINGS)
        .withColumnRenamed("read_at", "timestamp")
        .drop("sensor_id", "inserted_at")
    )
    logger_df.createOrReplaceTempView("shed")


def test_migrates_standalone_logger_with_its_store_and_watermark(
    shed, run, stored, tmp_path
):
    logger_file = make_logger_file("2024-06", "a", "2024-06-10T10:00:00,,,50")
    path = tmp_path / "store" / logger_file.object_key
    path.parent.mkdir(parents=True)
    path.write_bytes(gzip.compress(logger_file.body.encode()))
    (tmp_path / "mark.json").write_text(
        json.dumps({"last_exported_timestamp": "2024-06-10T11:00:00"})
    )

    run("merge --sensor-id 7 --bronze-folder @/store --lake @/lake")
    run(
        "export --sensor-id 7 --source table:shed --initial-marks @/mark.json --lake @/lake"
    )
    run("merge --lake @/lake")

    assert stored("lake/silver/readings", "sensor_id", "humidity_percent") == [
        (7, 50),
        (7, 72),
    ]


def test_builds_marts_from_standalone_logger_catalog_table(shed, run, stored):
    run("build --source table:shed --sensor-id 7 --marts @/marts --only daily_summary")
    run(
        "update-daily --source table:shed --sensor-id 7 --output @/live --now 2024-06-10T11:30"
    )

    assert stored("marts/daily_summary", "sensor_id", "reading_count") == [(7, 3)]
    assert stored("live/daily_summary", "sensor_id", "reading_count") == [(7, 2)]


@pytest.mark.parametrize(
    ("limits", "code", "status"),
    [("", 0, "warn"), ("--error-after 2.5", EXIT_DATA_FAILURE, "error")],
)
def test_freshness_warns_or_fails_on_stale_data(run, stored, limits, code, status):
    assert (
        run(
            f"freshness --source @/readings.parquet --output @ --now 2024-06-10T15:00 {limits}"
        )
        == code
    )
    assert stored("freshness", "status") == [(status,)]


def test_alert_threshold_applies_to_batch_and_streaming(run, stored, tmp_path):
    polls = [
        Poll(poll_id, 1, row.read_at, 20.0, row.humidity_percent)
        for poll_id, row in enumerate(READINGS)
    ]
    write_table(tmp_path / "polls" / "first.parquet", polls, "sensor_polls")

    run("alerts --source @/readings.parquet --output @/replayed --threshold 61")
    run("stream logger --input @/polls --output @/live --threshold 61")

    assert (
        stored("replayed/messages", "detected_at")
        == stored("live/alerts", "detected_at")
        == [(NOON,)]
    )


def test_report_uses_now_option_as_current_time(run, stored):
    run("report panel_freshness_and_total --data @ --output @ --now 2024-06-10T12:05")
    assert stored("panel_freshness_and_total", "age_minutes") == [(5,)]


def test_data_quality_report_exits_nonzero_on_failure(run, tmp_path):
    command = "report warehouse_tests --data @ --output @ --now 2024-06-10T12:00"
    assert run(command) == 0
    write_table(
        tmp_path / "readings.parquet", [*READINGS, reading(NOON - DAY)], "readings"
    )
    assert run(command) == EXIT_DATA_FAILURE


def test_builds_charts_from_catalog_marts(spark, run, stored):
    model_args = "--source @/readings.parquet --marts @/marts --schema nightly --now 2024-06-10T12:00"
    run(f"build {model_args} --only daily_summary")
    run(f"charts {model_args} --output @/charts")

    assert spark.newSession().table("nightly.daily_summary").count() == 1
    assert stored("charts/08_daily_humidity", "Max Humidity") == [(72,)]


def test_compacted_stores_can_be_merged(run, stored, tmp_path):
    files = [
        make_logger_file("2024-06", name, f"2024-06-10T10:00:00,,,{value}")
        for name, value in [("b", 1), ("a", 2)]
    ]
    write_table(tmp_path / "files.parquet", files, "bronze_files")
    run("compact --bronze-table @/files.parquet --output @/compact")
    run("merge --bronze-folder @/compact/stores --lake @/lake")
    assert stored("lake/silver/readings", "humidity_percent") == [(2,)]


def test_replay_fails_if_output_already_exists(run, stored):
    command = "replay daily --input @/readings.parquet --output @/tried --cuts 2024-06-10T11:30"
    run(command)
    with pytest.raises(FileExistsError):
        run(command)
    assert stored("tried/daily_summary", "reading_count", "last_batch") == [(3, 1)]


def test_forecast_covers_current_local_day_before_readings_arrive(run, stored):
    run("forecast --source @/readings.parquet --output @ --now 2024-06-12T01:00")
    assert stored("outlook", "day", "predicted_humidity") == [(NOON.date() + DAY, 64)]


def test_unknown_query_is_rejected_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(
            ["report", "no_such_query", "--data", "in", "--output", "out"]
        )
    assert "daily_summary" in capsys.readouterr().err
