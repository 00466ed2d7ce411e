"""Tests for the output files and rerun behaviour of the bronze export, silver merge and full pipeline."""

import gzip
import json
import math
import os
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hygrolake import runtime
from hygrolake.functions.times import TICK
from hygrolake.plans import compaction, export, silver, warehouse
from hygrolake.plans.lake import Lake, archive_readings, read_local_month
from hygrolake.sources import fleet_export
from hygrolake.sources.logger_stores import LoggerStores, parse_good_lines
from hygrolake.sources.marks import ProgressStore
from hygrolake.sources.partitioned import PartitionedTable
from tests import fleet
from tests.comparison import assert_same_rows
from tests.rows import (
    DAY,
    HEADER,
    HOUR,
    NOON,
    read_data_files,
    create_df,
    make_logger_file,
    reading,
)
from tests.stops import stopping_at


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


def run_bronze_export(lake, rows, **options):
    return export.export_readings(
        create_df(lake.spark, rows), lake.bronze_path, lake.export_marks(), **options
    )


def run_silver_merge(lake, files, merge_fn=silver.merge_new_files):
    stores = LoggerStores.from_table(create_df(lake.spark, files, "bronze_files"))
    return merge_fn(stores, lake.silver, lake.silver_marks(), lake.quarantine_path)


def read_watermarks(watermark_store):
    return {
        row.sensor_id: json.loads(row.body) for row in watermark_store.read().collect()
    }


def test_export_writes_gzip_csv_with_header_and_iso_timestamps(lake):
    run_bronze_export(lake, [reading(NOON + TICK, math.nan, None), reading(None)])

    ((name, content),) = read_data_files(lake.bronze_path).items()
    assert name.startswith("year=2024/month=06/") and name.endswith(".csv.gz")
    assert gzip.decompress(content).decode().splitlines() == [
        "sensor_id,timestamp,temperature_c,temperature_f,humidity_percent,inserted_at",
        "1,2024-06-10T12:00:00.000001,,,NaN,2024-06-10T12:00:00.000001",
    ]
    assert read_watermarks(lake.export_marks()) == {
        1: {"last_exported_timestamp": "2024-06-10T12:00:00.000001"}
    }


def test_export_is_incremental_and_idempotent(lake):
    rows = [reading(NOON), reading(NOON, sensor_id=2)]
    run_bronze_export(lake, rows)
    files_before = read_data_files(lake.root)

    assert (
        run_bronze_export(lake, rows) == 0
        and read_data_files(lake.root) == files_before
    )
    assert (
        run_bronze_export(lake, [*rows, reading(NOON + HOUR), reading(NOON - HOUR)])
        == 1
    )
    assert files_before.items() < read_data_files(lake.root).items()
    assert read_watermarks(lake.export_marks()) == {
        1: {"last_exported_timestamp": "2024-06-10T13:00:00"},
        2: {"last_exported_timestamp": "2024-06-10T12:00:00"},
    }


def test_overlap_exports_late_reading_without_rewinding_watermark(lake):
    run_bronze_export(lake, [reading(NOON)])
    assert (
        run_bronze_export(
            lake, [reading(NOON - HOUR), reading(NOON - 2 * HOUR)], overlap=2 * HOUR
        )
        == 1
    )
    assert read_watermarks(lake.export_marks()) == {
        1: {"last_exported_timestamp": "2024-06-10T12:00:00"}
    }


def test_gzip_folder_source_matches_table_source(spark, tmp_path):
    for file in fleet.make_logger_files():
        path = tmp_path / f"sensor_id={file.sensor_id}" / file.object_key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(gzip.compress(file.body.encode()))

    from_folder = LoggerStores.from_folder(spark, str(tmp_path))
    from_table = LoggerStores.from_table(
        create_df(spark, fleet.make_logger_files(), "bronze_files")
    )

    assert_same_rows(from_folder.files, from_table.files)
    assert_same_rows(
        from_folder.listing.drop("uploaded_at"), from_table.listing.drop("uploaded_at")
    )


def test_corrupt_gzip_files_are_quarantined_without_blocking_valid_files(
    lake, tmp_path
):
    compressed = gzip.compress(
        make_logger_file("2024-06", "any", "2024-06-01T00:00:00,1,1,1").body.encode()
    )
    partition_dir = tmp_path / "store" / "raw" / "readings" / "year=2024" / "month=06"
    partition_dir.mkdir(parents=True)
    # The corrupt uploads are synthetic test data.
    for name, content in {
        "cut": compressed[:-12],
        "plain": b"no gzip",
        "whole": compressed,
    }.items():
        (partition_dir / f"{name}.csv.gz").write_bytes(content)
    stores = LoggerStores.from_folder(lake.spark, str(tmp_path / "store"), sensor_id=1)

    silver.merge_new_files(
        stores, lake.silver, lake.silver_marks(), lake.quarantine_path
    )

    quarantined_rows = lake.spark.read.parquet(lake.quarantine_path).collect()
    assert sorted(Path(row.object_key).name for row in quarantined_rows) == [
        "cut.csv.gz",
        "plain.csv.gz",
    ]
    assert [Path(row.object_key).name for row in lake.silver.read().collect()] == [
        "whole.csv.gz"
    ]


def test_full_build_sorts_silver_quarantines_malformed_lines_and_sets_watermark_to_max_key(
    session_with, tmp_path
):
    lake = Lake(session_with({runtime.TABLE_BUCKETS_CONF: "1"}), str(tmp_path))
    # The malformed line is synthetic test data.
    later_file = make_logger_file(
        "2024-06",
        "b",
        "2024-06-03T00:00:00,3,3,3",
        "",
        "1,5 °C",
        "2024-06-01T00:00:00,1,1,1",
    )
    earlier_file = make_logger_file("2024-06", "a", "2024-06-03T02:00:00+02:00,2,2,2")

    run_silver_merge(
        lake,
        [later_file, earlier_file, earlier_file._replace(sensor_id=0)],
        silver.build,
    )

    (name,) = read_data_files(lake.silver.path)
    parquet_file = pq.ParquetFile(Path(lake.silver.path, name))
    assert (
        name.startswith("year=2024/month=06/")
        and parquet_file.metadata.row_group(0).column(0).compression == "SNAPPY"
    )
    assert [
        (row["sensor_id"], row["temperature_c"])
        for row in parquet_file.read().to_pylist()
    ] == [(0, 2), (1, 1), (1, 2)]
    assert lake.spark.read.parquet(lake.quarantine_path).drop("run").collect() == [
        (1, later_file.object_key, 4, "1,5 °C")
    ]
    assert read_watermarks(lake.silver_marks()) == {
        0: {"last_key": earlier_file.object_key},
        1: {"last_key": later_file.object_key},
    }


def test_incremental_merge_rewrites_only_affected_partitions_despite_interruptions(
    lake,
):
    may_file = make_logger_file("2024-05", "a", "2024-05-01T00:00:00,1,1,1")
    june_file = make_logger_file("2024-06", "a", "2024-06-01T00:00:00,2,2,2")
    old_files = [may_file, june_file, june_file._replace(sensor_id=2)]
    # The malformed line is synthetic test data.
    new_file = make_logger_file(
        "2024-06",
        "b",
        "2024-06-01T00:00:00,9,9,9",
        "2024-06-02T00:00:00,3,3,3",
        "2024-06",
    )
    run_silver_merge(lake, old_files)
    silver.backfill(create_df(lake.spark, [reading(NOON, celsius=4.0)]), lake.silver)
    may_partition = Path(lake.silver.path, "year=2024", "month=05")
    may_files_before = read_data_files(may_partition)

    for failure_point in [(PartitionedTable, "_replace"), (ProgressStore, "save")]:
        with stopping_at(*failure_point):
            run_silver_merge(lake, [*old_files, new_file])
        assert read_watermarks(lake.silver_marks())[1] == {
            "last_key": june_file.object_key
        }
    assert run_silver_merge(lake, [*old_files, new_file]).collect() == [
        (1, "2024", "06")
    ]

    silver_df = lake.silver.read().select("sensor_id", "temperature_c")
    assert_same_rows(silver_df, [(1, 1.0), (1, 2.0), (1, 3.0), (1, 4.0), (2, 2.0)])
    assert read_data_files(may_partition) == may_files_before
    assert lake.spark.read.parquet(lake.quarantine_path).count() == 1

    files_before = read_data_files(lake.root)
    assert (
        run_silver_merge(lake, [*old_files, new_file]).isEmpty()
        and read_data_files(lake.root) == files_before
    )


def test_pipeline_produces_same_marts_after_interruption_at_each_stage(lake):
    rows = [
        reading(NOON, 40.0),
        reading(NOON, 90.0, inserted_at=NOON + HOUR),
        reading(NOON + HOUR, 60.0),
    ]
    readings_df = create_df(lake.spark, rows)
    failure_points = [
        (ProgressStore, "save"),
        (PartitionedTable, "insert_missing"),
        (ProgressStore, "save"),
        (warehouse, "replace_table", warehouse.BuildError),
    ]
    for failure_point in failure_points:
        with stopping_at(*failure_point):
            lake.run(readings_df, NOON + DAY)

    assert lake.run(readings_df, NOON + DAY).passed

    assert (
        fleet_export.read(lake.spark, lake.bronze_path).count(),
        lake.silver.read().count(),
    ) == (6, 2)
    assert lake.warehouse().model("daily_summary").select(
        "reading_count", "humidity_avg"
    ).collect() == [(2, 50)]


def test_read_local_month_scans_only_two_partitions(spark, tmp_path):
    start = datetime(2023, 12, 1, 5)
    end = datetime(2024, 1, 1, 5)
    timestamps = [start - DAY, start - TICK, start, end - TICK, end, end + 40 * DAY]
    december_df = read_local_month(
        archive_readings(create_df(spark, map(reading, timestamps)), str(tmp_path)),
        2023,
        12,
    )

    assert sorted(row.read_at for row in december_df.collect()) == [start, end - TICK]
    assert {Path(path).parent.name for path in december_df.inputFiles()} == {
        "month=12",
        "month=01",
    }


def test_exported_rows_are_sorted_by_timestamp(lake):
    run_bronze_export(
        lake,
        [
            reading(NOON + hours * HOUR, sensor_id=hours % 2)
            for hours in (5, 1, 4, 0, 3, 2)
        ],
    )
    (content,) = read_data_files(lake.bronze_path).values()
    timestamps = [
        line.split(",")[1]
        for line in gzip.decompress(content).decode().splitlines()[1:]
    ]
    assert timestamps == sorted(timestamps) and len(timestamps) == 6


def test_exported_file_is_merged_regardless_of_name_and_mtime(lake):
    run_bronze_export(lake, [reading(NOON)])
    lake.merge_export()
    ((name, content),) = read_data_files(lake.bronze_path).items()
    restored_path = Path(lake.bronze_path, name).with_name("part-0 [restored].csv.gz")
    restored_path.write_bytes(
        gzip.compress(gzip.decompress(content).replace(b"\n1,", b"\n2,"))
    )
    os.utime(restored_path, (0, 0))

    lake.merge_export()

    assert sorted(row.sensor_id for row in lake.silver.read().collect()) == [1, 2]


def test_full_build_replaces_only_logger_rows_of_input_sensors(lake):
    may_file = make_logger_file("2024-05", "a", "2024-05-01T00:00:00,1,1,1")
    june_file = make_logger_file("2024-06", "a", "2024-06-01T00:00:00,2,2,2")
    run_silver_merge(lake, [may_file, june_file, june_file._replace(sensor_id=2)])
    run_bronze_export(lake, [reading(NOON, celsius=3.0)])
    lake.merge_export()
    silver.backfill(
        create_df(lake.spark, [reading(NOON + HOUR, celsius=4.0)]), lake.silver
    )

    run_silver_merge(
        lake,
        [june_file._replace(body=june_file.body.replace("2,2,2", "5,5,5"))],
        silver.build,
    )

    assert_same_rows(
        lake.silver.read().select("sensor_id", "temperature_c"),
        [(1, 3.0), (1, 4.0), (1, 5.0), (2, 2.0)],
    )


def test_bootstrapped_lake_preserves_rows_on_rebuild_and_rerun_is_noop(lake):
    # The malformed lines are synthetic test data.
    old_file = make_logger_file("2024-06", "a", "2024-06-10T12:00:00,1,1,1", "old junk")
    new_file = make_logger_file("2024-06", "b", "2024-06-10T13:00:00,2,2,2", "new junk")
    stores = LoggerStores.from_table(
        create_df(
            lake.spark,
            [old_file, new_file, old_file._replace(sensor_id=2)],
            "bronze_files",
        )
    )
    initial_watermarks = [
        (sensor_id, json.dumps({"last_key": old_file.object_key}))
        for sensor_id in (1, 2)
    ]
    watermark_store = lake.silver_marks(
        create_df(lake.spark, initial_watermarks, "silver_marks")
    )
    rows = [reading(NOON + HOUR, celsius=9.0), reading(NOON + 2 * HOUR, celsius=3.0)]
    expected = [(1, 1.0), (1, 2.0), (1, 3.0), (2, 1.0)]

    silver.bootstrap_from_marks(
        stores, lake.silver, watermark_store, lake.quarantine_path
    )
    run_bronze_export(lake, rows)
    lake.merge(stores, watermark_store)
    assert_same_rows(lake.silver.read().select("sensor_id", "temperature_c"), expected)

    lake.silver.rewrite(
        lake.silver.read(), lambda existing_df: existing_df.where("sensor_id = 2")
    )
    lake.rebuild_silver(stores, watermark_store, sensor_id=1)
    assert_same_rows(lake.silver.read().select("sensor_id", "temperature_c"), expected)
    quarantined_df = lake.spark.read.parquet(lake.quarantine_path).select(
        "sensor_id", "line"
    )
    assert_same_rows(
        quarantined_df, [(1, "old junk"), (1, "new junk"), (2, "old junk")]
    )

    files_before = read_data_files(lake.root)
    run_bronze_export(lake, rows)
    lake.merge(stores, watermark_store)
    assert read_data_files(lake.root) == files_before


def test_new_file_rewrites_one_bucket_even_after_bucket_config_changes(
    lake, session_with
):
    fleet_files = [
        make_logger_file(
            "2024-06", "a", "2024-06-01T00:00:00,1,1,1", sensor_id=sensor_id
        )
        for sensor_id in range(60)
    ]
    run_silver_merge(lake, fleet_files)
    files_before = read_data_files(lake.silver.path)

    reconfigured_lake = Lake(session_with({runtime.TABLE_BUCKETS_CONF: "3"}), lake.root)
    run_silver_merge(
        reconfigured_lake,
        [*fleet_files, make_logger_file("2024-06", "b", "2024-06-02T00:00:00,2,2,2")],
    )

    changed_files = files_before.items() ^ read_data_files(lake.silver.path).items()
    assert (
        len({Path(name).parent for name in files_before}) == 8
        and len({Path(name).parent for name, _ in changed_files}) == 1
    )
    assert lake.silver.read().count() == 61


def test_compaction_splits_large_partition_and_preserves_silver_rows(spark, tmp_path):
    stores = LoggerStores.from_table(
        create_df(spark, fleet.make_logger_files(), "bronze_files")
    )
    target_path = str(tmp_path / "new stores")
    quarantine_path = str(tmp_path / "quarantine")

    compacted = compaction.compact(
        stores, target_path, quarantine_path, lines_per_file=60
    )

    partition_dir = Path(
        target_path,
        f"sensor_id={fleet.BUSY}",
        "raw",
        "readings",
        "year=2024",
        "month=10",
    )
    files = [
        gzip.decompress(path.read_bytes()).decode().splitlines()
        for path in sorted(partition_dir.iterdir())
    ]
    assert [(lines[0], len(lines) - 1) for lines in files] == [
        (HEADER, 60),
        (HEADER, 60),
        (HEADER, 37),
    ]
    assert_same_rows(
        *(
            silver.first_lines(parse_good_lines(source.files)).drop("object_key")
            for source in (stores, compacted)
        )
    )
    assert spark.read.parquet(quarantine_path).count() == 15
    with pytest.raises(FileExistsError):
        compaction.compact(compacted, target_path, quarantine_path)
