"""Test the physical plan properties that the jobs rely on to scale."""

import gzip
import json
import re
from itertools import pairwise

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from hygrolake import runtime
from hygrolake.functions.times import with_month_partition_columns
from hygrolake.operators.ranking import first_per_key_range_partitioned, first_per_key
from hygrolake.plans import alerts, export, quality, silver, streaks
from hygrolake.plans.lake import archive_readings
from hygrolake.queries import snapshot
from hygrolake.sources import fleet_export
from hygrolake.sources.logger_stores import LoggerStores
from tests.comparison import assert_same_rows
from tests.rows import (
    DAY,
    HOUR,
    NOON,
    create_df,
    make_logger_file,
    reading,
    write_table,
)


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def get_shuffle_partitionings(plan):
    """Return the partitioning of each shuffle in a formatted plan."""
    return re.findall(r"\) Exchange\n.*\nArguments: (.*)", plan)


def test_daily_summary_uses_pushdown_and_one_shuffle_of_partial_aggregates(
    snapshots, plan_of
):
    plan = plan_of(snapshot.daily(snapshots["busy"].spark, snapshots["busy"].folder))

    assert len(get_shuffle_partitionings(plan)) == 1 and "partial_sum" in plan
    assert re.search(r"PushedFilters:.*LessThanOrEqual\(humidity_percent,100", plan)
    assert "inserted_at" not in plan


def test_recent_gaps_scans_only_the_last_week(snapshots, plan_of):
    staged_df = snapshot.staged_readings(
        snapshots["busy"].spark, snapshots["busy"].folder
    )
    plan = plan_of(quality.recent_gaps(staged_df, snapshot.NOW))
    assert re.search(
        r"PushedFilters:.*GreaterThanOrEqual\(read_at,2024-11-01T12:00", plan
    )


@pytest.mark.parametrize(
    "name", ["humidity_check_now", "panel_timeseries", "calendar_heatmap"]
)
def test_time_range_filter_is_pushed_down(snapshots, plan_of, name):
    assert re.search(
        r"PushedFilters:.*GreaterThan(OrEqual)?\(read_at,",
        plan_of(snapshots["busy"].query(name)),
    )


def test_large_fleet_export_scans_history_only_for_lagging_sensors(
    spark, tmp_path, plan_of
):
    def create_watermarks_df(sensor_ids):
        body = json.dumps({"last_exported_timestamp": NOON.isoformat()})
        return create_df(
            spark, [(sensor_id, body) for sensor_id in sensor_ids], "export_marks"
        )

    rows = [
        reading(NOON + days * DAY, sensor_id=sensor_id)
        for sensor_id in range(1000)
        for days in (-90, 0, 1)
    ]
    readings_df = spark.read.parquet(
        write_table(tmp_path / "readings.parquet", rows, "readings")
    )

    incremental_df = export.get_pending_readings(
        readings_df, create_watermarks_df(range(1000))
    )
    (pushed_filters,) = re.findall("PushedFilters:.*", plan_of(incremental_df))
    assert (
        "GreaterThan(read_at,2024-06-08T12:00)" in pushed_filters
        and incremental_df.count() == 1000
    )

    missing_watermark_df = export.get_pending_readings(
        readings_df, create_watermarks_df(set(range(1000)) - {500})
    )
    assert (
        "GreaterThanOrEqual(sensor_id,500), LessThanOrEqual(sensor_id,500)"
        in plan_of(missing_watermark_df)
    )
    assert (
        missing_watermark_df.count(),
        missing_watermark_df.where("sensor_id = 500").count(),
    ) == (1002, 3)


def test_extreme_humidity_does_not_add_sum_columns_to_other_rows(spark, plan_of):
    means_df = alerts.rolling_humidity(
        create_df(
            spark, [reading(NOON, 1e300), reading(NOON + HOUR), reading(NOON + DAY)]
        )
    )
    assert "sum_part2" not in plan_of(means_df)
    assert [row.avg_humidity for row in sorted(means_df.collect())] == [
        1e300,
        5e299,
        50,
    ]


def test_logger_files_are_not_read_for_listings_or_pruned_months(
    spark, tmp_path, plan_of
):
    may_path, june_path = (
        tmp_path / make_logger_file(month, "a").object_key
        for month in ("2024-05", "2024-06")
    )
    for path in (may_path, june_path):
        path.parent.mkdir(parents=True)
        path.write_bytes(gzip.compress(b"text"))
    stores = LoggerStores.from_folder(spark, str(tmp_path), sensor_id=1)
    may_path.unlink()

    assert "content" not in plan_of(stores.listing)
    assert [row.body for row in stores.files.where("month = '06'").collect()] == [
        "text"
    ]


def test_read_since_pushes_down_earliest_incoming_timestamp(spark, tmp_path, plan_of):
    table = archive_readings(
        create_df(spark, [reading(NOON - days * DAY) for days in (0, 1, 40)]),
        str(tmp_path),
    )
    recent_df = table.read_since(
        with_month_partition_columns(create_df(spark, [reading(NOON)]), "read_at"),
        "read_at",
    )

    assert [row.read_at for row in recent_df.collect()] == [NOON]
    assert re.search(
        r"PushedFilters:.*GreaterThanOrEqual\(read_at,2024-06-10T12:00",
        plan_of(recent_df),
    )


@pytest.mark.parametrize(
    "name",
    [
        "rolling_humidity_12h",
        "humidity_breach_episodes",
        "stuck_sensor_runs",
        "pooled_humidity_runs",
    ],
)
def test_chained_window_operators_shuffle_readings_once_by_block(
    snapshots, plan_of, name
):
    plan = plan_of(snapshots["busy"].query(name))
    reading_shuffles = re.findall(
        r"\) Exchange\nInput.*\b(?:_at|read_at\w*)#.*\nArguments: (.*)", plan
    )
    assert len(reading_shuffles) == 1 and "_block" in reading_shuffles[0]


def test_single_shuffle_deduplicates_into_balanced_range_partitions(
    session_with, plan_of, monkeypatch
):
    spark = session_with({runtime.BLOCK_ROWS_CONF: "100"})
    monkeypatch.setattr(runtime, "sorting_tasks", lambda *_: 5)
    df = spark.range(6000).selectExpr(
        "string(id % 3) AS folder", "id % 1000 AS number", "id"
    )

    deduplicated_df = first_per_key_range_partitioned(
        df, ["folder", "number"], [desc("id")]
    )

    assert len(get_shuffle_partitionings(plan_of(deduplicated_df))) == 1
    partitions = deduplicated_df.rdd.glom().collect()
    assert len(partitions) == 5 and all(
        400 < len(partition) < 800 for partition in partitions
    )
    assert all(
        earlier < later
        for earlier, later in pairwise(
            row for partition in partitions for row in partition
        )
    )
    assert sorted(row.id for partition in partitions for row in partition) == list(
        range(3000, 6000)
    )


def test_hot_key_is_deduplicated_before_range_partitioning(
    session_with, plan_of, monkeypatch
):
    spark = session_with({runtime.BLOCK_ROWS_CONF: "100"})
    monkeypatch.setattr(runtime, "sorting_tasks", lambda *_: 4)
    df = spark.range(6000).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id > 9 THEN id % 500 END AS number", "id"
    )

    deduplicated_df = first_per_key_range_partitioned(df, ["number"], ["id"])

    assert len(
        get_shuffle_partitionings(plan_of(deduplicated_df))
    ) == 2 and "row_number(), 1, Partial" in plan_of(deduplicated_df)
    assert_same_rows(deduplicated_df, first_per_key(df, ["number"], ["id"]))


def test_backfill_reads_source_once(spark, tmp_path):
    table = silver.silver_table(spark, str(tmp_path / "silver"))
    rows_read = spark.sparkContext.accumulator(0)
    silver.backfill(create_df(spark, [reading(NOON, celsius=1.0)]), table)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    source_df = create_df(
        spark, [reading(NOON, celsius=2.0), reading(NOON + HOUR, celsius=3.0)]
    )
    silver.backfill(source_df.mapInArrow(count_rows, source_df.schema), table)

    assert rows_read.value == 2
    assert_same_rows(table.read().select("temperature_c"), [(1.0,), (3.0,)])


def test_large_export_files_among_small_files_are_read_in_separate_partitions(
    session_with, tmp_path
):
    spark = session_with({"spark.sql.files.minPartitionNum": "4"})
    path = str(tmp_path / "export")
    readings_df = spark.range(60_040).selectExpr(
        "id AS sensor_id",
        "cast(add_months(date '2020-01-01', int(if(id < 40, id + 4, id % 4))) AS timestamp_ntz) AS read_at",
        "rand(1) AS temperature_c",
        "rand(20) AS temperature_f",
        "rand(300) AS humidity_percent",
        "read_at AS inserted_at",
    )
    fleet_export.append(readings_df, path)

    sizes = [
        row["count"]
        for row in fleet_export.read(spark, path)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert (sum(sizes), max(sizes)) == (60_040, 15_000)


def test_top_n_queries_apply_partial_limit_before_shuffle(snapshots, plan_of):
    staged_df = snapshot.staged_readings(
        snapshots["busy"].spark, snapshots["busy"].folder
    )
    for df in (
        streaks.longest_streaks(staged_df),
        snapshots["busy"].query("fleet_extreme_days"),
    ):
        assert re.search(r"row_number\(\), \d+, Partial", plan_of(df))


@pytest.mark.parametrize("name", ["panel_timeseries", "panel_timeseries_legend"])
def test_range_joins_stay_equi_joins_when_broadcast_is_disabled(
    snapshots, plan_of, name
):
    plan = plan_of(snapshots["copies"].query(name))
    assert "SortMergeJoin" in plan and not re.search("Broadcast|Cartesian", plan)
