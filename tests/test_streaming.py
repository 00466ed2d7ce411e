"""Tests for streaming jobs across micro-batches, restarts and reprocessed batches."""

import random
from datetime import timedelta
from decimal import Decimal
from itertools import pairwise
from operator import attrgetter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from hygrolake.functions.times import EPOCH
from hygrolake.plans import alerts
from hygrolake.plans.alerts import AlertRule
from hygrolake.plans.export import export_readings
from hygrolake.plans.lake import Lake
from hygrolake.queries import load_sql_definition
from hygrolake.sources.partitioned import PartitionedTable
from hygrolake.sources.replay import replay
from hygrolake.sources.scratch import materialize
from hygrolake.sources.tables import stream_table
from hygrolake.streaming.alerts import ArrivalAlerts, WindowSums
from hygrolake.streaming.job import StreamJob
from hygrolake.streaming.lake import BronzeExport, ReadingRouter, SilverMerge
from hygrolake.streaming.logger import PollIngestion, Logger
from hygrolake.streaming.marts import CurrentConditions, DailySummary, SlidingHumidity
from hygrolake.streaming.silences import GapMonitor
from hygrolake.streaming.streaks import StreakTracker
from tests import fleet
from tests.comparison import assert_same_rows
from tests.rows import (
    DAY,
    HOUR,
    MINUTE,
    NOON,
    Poll,
    read_data_files,
    create_df,
    make_logger_file,
    reading,
    write_table,
)

# Maps each job to its reference SQL query and the column its input must be ordered by, if any.
JOBS = {
    PollIngestion: ("ingest_readings", None),
    Logger: ("logger_with_alerts", "polled_at"),
    ArrivalAlerts: ("arrival_alerts", "inserted_at"),
    BronzeExport: ("folder_contents", None),
    SilverMerge: ("first_lines", None),
    ReadingRouter: ("routed_counts", "inserted_at"),
    DailySummary: ("daily_summary", None),
    SlidingHumidity: ("sliding_humidity", None),
    CurrentConditions: ("latest_readings", None),
    GapMonitor: ("silences", "inserted_at"),
    StreakTracker: ("poll_streaks", "polled_at"),
}


class StreamingJobHarness:
    """Writes batches of rows to a job's input directory and restarts the job for each batch."""

    def __init__(self, spark, kind: type[StreamJob], folder: Path, **settings):
        self.spark = spark
        self.kind = kind
        self.folder = folder
        self.settings = settings
        self.deliveries = 0

    @property
    def job(self):
        return self.kind(self.spark, str(self.folder / "job"), **self.settings)

    def deliver(self, *rows):
        write_table(
            self.folder / "input" / f"{self.deliveries}.parquet",
            rows,
            self.kind.input_table,
        )
        self.deliveries += 1
        return self.resume()

    def resume(self):
        return self.job.catch_up(
            stream_table(self.spark, str(self.folder / "input"), self.kind.input_table)
        )

    def forget_last_batch(self):
        """Delete each checkpoint's last commit to simulate a crash between writing and committing a batch."""
        for commits_dir in self.folder.glob("job/checkpoints/*/commits"):
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            for name in (str(last_batch_id), f".{last_batch_id}.crc"):
                (commits_dir / name).unlink(missing_ok=True)


def deliveries(table, order_column):
    """Split a table into three batches. For ordered input, split between rows with the same timestamp."""
    rows = fleet.make_tables()[table]
    random.Random(11).shuffle(rows)
    splits = [len(rows) // 3, 2 * len(rows) // 3]
    if order_column:
        get_time = attrgetter(order_column)
        rows.sort(key=get_time)
        splits = [
            next(
                i
                for i in range(split, len(rows))
                if get_time(rows[i - 1]) == get_time(rows[i])
            )
            for split in splits
        ]
    first, second, third = (
        rows[start:end] for start, end in pairwise([0, *splits, len(rows)])
    )
    redelivered = first[::9] + second[-3:] if table == "sensor_polls" else []
    return first, second, third + redelivered


def test_failed_batch_raises_and_is_applied_exactly_once_on_restart(
    spark, tmp_path, monkeypatch
):
    harness = StreamingJobHarness(spark, DailySummary, tmp_path)
    original_process = DailySummary.process

    def process_and_fail(job, batch, batch_id):
        original_process(job, batch, batch_id)
        raise OSError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(DailySummary, "process", process_and_fail)
        harness.deliver(reading(NOON), reading(NOON))

    assert [row.reading_count for row in harness.resume().collect()] == [2]


def test_batch_cleans_up_scratch_tables(spark, tmp_path, monkeypatch):
    scratch_files = []
    monkeypatch.setattr(
        DailySummary,
        "process",
        lambda job, batch, _: scratch_files.extend(materialize(batch).inputFiles()),
    )
    StreamingJobHarness(spark, DailySummary, tmp_path).deliver(reading(NOON))
    assert scratch_files and not any(
        Path(path.removeprefix("file://")).exists() for path in scratch_files
    )


def test_job_with_trigger_interval_keeps_running(spark, tmp_path):
    job = CurrentConditions(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "input"
    write_table(input_dir / "newer.parquet", [reading(NOON, 60.0)], "readings")
    (query,) = job.start(
        stream_table(spark, str(input_dir), "readings"), "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        create_df(spark, [reading(NOON - HOUR, 99.0)]).write.mode("append").parquet(
            str(input_dir)
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.result().collect() == [(1, NOON, Decimal(68), Decimal(60), 2)]


def test_failed_polls_are_deduplicated_and_produce_no_readings(spark, tmp_path):
    harness = StreamingJobHarness(spark, PollIngestion, tmp_path)
    failed_poll = Poll(2, 1, NOON + MINUTE, error_text="")

    readings_df = harness.deliver(Poll(1, 1, NOON), failed_poll, failed_poll)

    assert readings_df.collect() == [(1, 1, NOON, 20.0, 68.0, 50.0)]
    assert harness.job.failures.read().drop("day").collect() == [failed_poll]


def test_alert_is_reevaluated_when_more_rows_arrive_with_same_timestamp(
    spark, tmp_path
):
    harness = StreamingJobHarness(spark, ArrivalAlerts, tmp_path)
    assert harness.deliver(reading(NOON, 60.0)).collect() == [(1, NOON, 60.0, 1)]
    assert harness.deliver(
        reading(NOON, 40.0), reading(NOON + HOUR, 80.0)
    ).collect() == [(1, NOON + HOUR, 60.0, 3)]


def test_gap_is_reported_while_open_and_closed_when_readings_resume(spark, tmp_path):
    harness = StreamingJobHarness(spark, GapMonitor, tmp_path)
    other_sensor_rows = [
        reading(NOON + hours * HOUR, sensor_id=2) for hours in range(8)
    ]
    assert harness.deliver(reading(NOON), *other_sensor_rows[:4]).collect() == [
        (1, NOON, None, 3 * 3600.0, "warn")
    ]
    gaps_df = harness.deliver(*other_sensor_rows[4:], reading(NOON + 7 * HOUR))
    assert gaps_df.collect() == [(1, NOON, NOON + 7 * HOUR, 7 * 3600.0, "error")]


def test_streak_stays_open_until_poll_falls_below_threshold(spark, tmp_path):
    harness = StreamingJobHarness(spark, StreakTracker, tmp_path)
    polls = [
        Poll(i, 1, NOON + i * HOUR, 20.0, humidity)
        for i, humidity in enumerate([60, 70, 80, 59.0])
    ]
    assert harness.deliver(*polls[:2]).collect() == [
        (0, 1, NOON, NOON + HOUR, 2, 65, 70, True)
    ]
    assert harness.deliver(*polls[2:]).collect() == [
        (0, 1, NOON, NOON + 2 * HOUR, 3, 70, 80, False)
    ]


def test_router_accepts_first_arrivals_and_records_rejection_reasons(spark, tmp_path):
    harness = StreamingJobHarness(spark, ReadingRouter, tmp_path)
    first = reading(NOON, 51.0)
    late = reading(NOON - DAY, inserted_at=NOON)
    invalid = reading(NOON, 101.0)

    counts_df = harness.deliver(
        reading(NOON, 50.0, inserted_at=NOON + 6 * HOUR), first, late, invalid
    )

    assert counts_df.collect() == [(1, 1, 1, 1, 1)]
    assert harness.job.accepted.read().collect() == [(*first, "2024", "06")]
    assert_same_rows(
        harness.job.set_aside.read(),
        [(*late, "late"), (*invalid, "humidity_out_of_range")],
    )


def test_export_quarantines_readings_with_null_timestamp(spark, tmp_path):
    harness = StreamingJobHarness(spark, BronzeExport, tmp_path)
    assert harness.deliver(reading(NOON), reading(None)).collect() == [
        (*reading(NOON), "2024", "06")
    ]
    assert spark.read.parquet(harness.job.untimed_path).collect() == [reading(None)]


def test_late_file_with_lower_key_updates_only_its_month_partition(spark, tmp_path):
    harness = StreamingJobHarness(spark, SilverMerge, tmp_path)
    may_line = "2024-05-01T00:00:00,1,1,1"
    june_line = "2024-06-01T00:00:00,2,2,2"
    harness.deliver(
        make_logger_file("2024-05", "b", may_line),
        make_logger_file("2024-06", "b", june_line),
    )
    june_partition = Path(harness.job.silver.path, "year=2024", "month=06")
    june_files = read_data_files(june_partition)

    # The truncated line is synthetic test data.
    silver_df = harness.deliver(
        make_logger_file("2024-05", "a", "2024-05-01T00:00:00,3,3,3", "2024-05-0")
    )

    assert sorted((row.month, row.temperature_c) for row in silver_df.collect()) == [
        ("05", 3.0),
        ("06", 2.0),
    ]
    assert read_data_files(june_partition) == june_files
    assert [
        (row.line_no, row.line) for row in harness.job.bad_lines.read().collect()
    ] == [(3, "2024-05-0")]


def test_replay_streams_table_in_timestamp_order(spark, tmp_path):
    readings_df = create_df(
        spark, [reading(NOON + timedelta(hours=hours)) for hours in (3, 0, 2, 1)]
    )
    job = DailySummary(spark, str(tmp_path / "job"))
    streams = replay(readings_df, "inserted_at", [NOON + HOUR], str(tmp_path / "input"))
    assert [job.catch_up(stream).first().reading_count for stream in streams] == [1, 4]


def test_new_timestamps_are_appended_to_silver_without_rewriting_files(spark, tmp_path):
    harness = StreamingJobHarness(spark, SilverMerge, tmp_path)
    harness.deliver(make_logger_file("2024-06", "a", "2024-06-01T00:00:00,1,1,1"))
    files_before = read_data_files(harness.job.silver.path)

    silver_df = harness.deliver(
        make_logger_file(
            "2024-06", "b", "2024-06-01T00:00:00,9,9,9", "2024-06-02T00:00:00,2,2,2"
        )
    )

    assert sorted(row.temperature_c for row in silver_df.collect()) == [1, 2]
    assert files_before.items() < read_data_files(harness.job.silver.path).items()


def test_late_row_rewrites_only_its_day_bucket(spark, tmp_path):
    harness = StreamingJobHarness(spark, DailySummary, tmp_path)
    harness.deliver(*(reading(NOON + days * DAY) for days in range(4)))
    files_before = read_data_files(harness.job.mart.path)
    harness.deliver(reading(NOON))
    assert (
        len(files_before),
        len(files_before.items() & read_data_files(harness.job.mart.path).items()),
    ) == (4, 3)


def test_streaming_and_batch_exports_cannot_share_output_directory(spark, tmp_path):
    stream_harness, batch_harness = (
        StreamingJobHarness(spark, BronzeExport, tmp_path / name)
        for name in ("streamed", "batched")
    )

    def run_batch_export(lake):
        export_readings(
            create_df(spark, [reading(NOON + HOUR)]),
            lake.bronze_path,
            lake.export_marks(),
        )

    stream_harness.deliver(reading(NOON))
    with pytest.raises(FileExistsError, match="stream export"):
        run_batch_export(Lake(spark, stream_harness.job.path))
    assert Lake(spark, stream_harness.job.path).export_marks().version() == 0

    run_batch_export(Lake(spark, batch_harness.job.path))
    with pytest.raises(FileExistsError, match="batch export"):
        batch_harness.deliver(reading(NOON))


def make_input_row(kind, sensor_id, timestamp, humidity):
    """Build a poll for the Logger job, or a reading for any other job."""
    if kind is Logger:
        return Poll(
            (timestamp - EPOCH) // MINUTE * 100 + sensor_id,
            sensor_id,
            timestamp,
            20.0,
            humidity,
        )
    return reading(timestamp, humidity, sensor_id=sensor_id)


@pytest.mark.parametrize("kind", [ArrivalAlerts, Logger])
def test_small_batch_aggregates_only_rows_entering_or_leaving_window(
    spark, tmp_path, monkeypatch, kind
):
    def make_rows(start, stop):
        outliers = {(1, 6): 1e300, (2, 75): 1e6}
        keys = [
            (sensor_id, step) for sensor_id in (1, 2, 3) for step in range(start, stop)
        ]
        return [
            make_input_row(
                kind, key[0], NOON + key[1] * 10 * MINUTE, outliers.get(key, key[1] / 8)
            )
            for key in keys
        ]

    always_alert_rule = AlertRule(threshold=-1, cooldown_hours=0)
    row_counts = []
    original_breaches = WindowSums.breaches
    harness = StreamingJobHarness(spark, kind, tmp_path, rule=always_alert_rule)
    harness.deliver(*make_rows(0, 75))
    harness.deliver(*make_rows(75, 77))
    monkeypatch.setattr(
        WindowSums,
        "breaches",
        lambda *args: row_counts.append(args[1].count()) or original_breaches(*args),
    )

    alerts_df = harness.deliver(*make_rows(77, 79))

    history = [
        reading(row[2], row[4], sensor_id=row.sensor_id) if kind is Logger else row
        for row in make_rows(0, 79)
    ]
    assert_same_rows(
        alerts_df.select(alerts_df.columns[:3]),
        alerts.breaches(create_df(spark, history), always_alert_rule),
    )
    assert 0 < sum(row_counts) <= 3 * (1 + 3 + 3)


def test_poll_from_1970_reads_only_relevant_day_partitions(
    spark, tmp_path, monkeypatch
):
    harness = StreamingJobHarness(spark, Logger, tmp_path)
    partitions_read = set()
    original_read = PartitionedTable.read
    harness.deliver(
        *(
            make_input_row(Logger, 1, NOON - age, 40.0)
            for age in (30 * DAY, MINUTE, 0 * MINUTE)
        )
    )
    monkeypatch.setattr(
        PartitionedTable,
        "read",
        lambda table, days: partitions_read.update(days) or original_read(table, days),
    )

    new_polls = [
        (1, NOON + HOUR, 100.0),
        (2, NOON + HOUR, 50.0),
        (3, EPOCH + DAY, 70.0),
    ]
    alerts_df = harness.deliver(*(make_input_row(Logger, *row) for row in new_polls))

    assert sorted(row[:3] for row in alerts_df.collect()) == [
        (1, NOON + HOUR, 60.0),
        (3, EPOCH + DAY, 70.0),
    ]
    assert {day for (day,) in partitions_read} == {
        ts.date() for ts in (EPOCH, EPOCH + DAY, NOON - DAY, NOON)
    }
