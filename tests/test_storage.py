"""Test table storage, saved progress and the shared scratch directory, with a focus on crash recovery."""

import shutil
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from hygrolake.runtime import run_concurrently
from hygrolake.sources import partitioned
from hygrolake.sources.database import Database
from hygrolake.sources.files import set_flag
from hygrolake.sources.marks import RETAINED_VERSIONS, ProgressStore
from hygrolake.sources.partitioned import PartitionedTable, repartition_by_range
from hygrolake.sources.scratch import (
    SCRATCH_DIR_CONF,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from hygrolake.sources.storage import appending
from hygrolake.streaming.tables import BatchLog
from tests.comparison import assert_same_rows
from tests.rows import DAY, NOON, read_data_files, create_df
from tests.stops import stopping_at

SCHEMA = "id int, year string, month string"
MAY, JUNE = ("2024", "05"), ("2024", "06")


@pytest.fixture
def table(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "table"), SCHEMA, sort_by=["id"])
    table.overwrite(create_df(spark, [(1, *MAY), (2, *JUNE)], SCHEMA))
    return table


def test_insert_missing_is_idempotent_and_preserves_existing_files(spark, table):
    before = read_data_files(table.path)
    df = create_df(spark, [(1, *MAY), (1, *JUNE)], SCHEMA)
    table.insert_missing(df, df, ["id"])
    after_first_insert = read_data_files(table.path)
    table.insert_missing(df, df, ["id"])

    assert (
        before.items() < after_first_insert.items()
        and read_data_files(table.path) == after_first_insert
    )
    assert_same_rows(table.read(), [(1, *MAY), (1, *JUNE), (2, *JUNE)])


def test_partition_lost_during_rewrite_is_recovered_by_next_update(spark, table):
    june_df = create_df(spark, [(3, *JUNE)], SCHEMA)
    may_df = create_df(spark, [(4, *MAY)], SCHEMA)
    with stopping_at(PartitionedTable, "_replace"):
        table.rewrite(june_df, june_df.union)
    shutil.rmtree(Path(table.path, "year=2024", "month=06"))

    table.rewrite(may_df, may_df.union)

    assert_same_rows(table.read(), [(1, *MAY), (2, *JUNE), (3, *JUNE), (4, *MAY)])


def test_incompletely_staged_rewrite_is_never_published(spark, table):
    june_df = create_df(spark, [(3, *JUNE)], SCHEMA)
    may_df = create_df(spark, [(4, *MAY)], SCHEMA)
    table.rewrite(june_df, june_df.union)
    with stopping_at(partitioned, "set_flag"):
        table.rewrite(june_df, lambda existing_df: existing_df.limit(1))

    table.insert_missing(may_df, may_df, ["id"])

    assert_same_rows(table.read(), [(1, *MAY), (2, *JUNE), (3, *JUNE), (4, *MAY)])


def test_append_does_not_commit_orphaned_task_output(spark, tmp_path):
    spark.range(1).write.parquet(
        str(tmp_path / "_temporary" / "0" / "task_202401010000_0001_m_000000")
    )
    appending(spark.range(5, 6)).parquet(str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).collect() == [(5,)]


def test_repartition_by_range_spreads_identical_rows_across_partitions(session_with):
    spark = session_with({"spark.sql.adaptive.enabled": "false"})
    duplicates_df = spark.range(8000, numPartitions=8).select(
        (col("id") % 1).alias("value")
    )
    sizes = (
        repartition_by_range(duplicates_df, "value")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert max(row["count"] for row in sizes) <= 3000


def test_incomplete_save_preserves_previous_progress(spark, tmp_path):
    progress = ProgressStore(spark, str(tmp_path), "count bigint")
    assert progress.value() is None
    progress.save_value(lit(1))
    # Simulate a partially written file.
    (tmp_path / "version=2").mkdir()
    (tmp_path / "version=2" / "part-0.json").write_text('{"cou')

    assert progress.value() == 1
    progress.save_value(lit(2))
    assert (progress.version(), progress.value()) == (2, 2)


def test_progress_store_reuses_a_fixed_number_of_directories(spark, tmp_path):
    progress = ProgressStore(spark, str(tmp_path), "count bigint")
    for count in range(1, RETAINED_VERSIONS + 3):
        progress.save_value(lit(count))
    assert (progress.version(), progress.value(), len(list(tmp_path.iterdir()))) == (
        count,
        count,
        RETAINED_VERSIONS,
    )


def test_batch_log_recovers_from_interrupted_compaction(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id bigint", span_batches=2)
    for batch_id in (0, 1, 2):
        log.append(spark.range(batch_id, batch_id + 1), batch_id)
    shutil.rmtree(tmp_path / "span=0")
    set_flag(spark, str(tmp_path / "_compaction" / "unpublished"))

    log.append(spark.range(2, 3), 2)

    assert sorted(log.read().collect()) == [(0,), (1,), (2,)]
    assert {str(Path(name).parent) for name in read_data_files(tmp_path)} == {
        "span=0/batch=all",
        "span=1/batch=2",
    }


def test_compaction_rewrites_only_partitions_with_many_small_files(spark, table):
    for row_id in (3, 4):
        df = create_df(spark, [(row_id, *JUNE)], SCHEMA)
        table.insert_missing(df, df, ["id"])
    before = read_data_files(table.path)

    assert table.compact(most_small_files=2) == 1

    after = read_data_files(table.path)
    assert (len(before), len(after), len(before.items() & after.items())) == (4, 2, 1)
    assert_same_rows(table.read(), [(1, *MAY), (2, *JUNE), (3, *JUNE), (4, *JUNE)])


def test_existing_unbucketed_table_stays_unbucketed(spark, table):
    df = create_df(spark, [(2, *JUNE), (3, *JUNE)], SCHEMA)
    replace(table, bucket_by="id").insert_missing(df, df, ["id"])

    assert_same_rows(table.read(), [(1, *MAY), (2, *JUNE), (3, *JUNE)])
    assert not any("bucket" in name for name in read_data_files(table.path))


def test_scratch_tables_use_scratch_dir_and_are_deleted_on_scope_exit(spark):
    def create_scratch_file():
        return Path(materialize(spark.range(1)).inputFiles()[0].removeprefix("file://"))

    unscoped_path = create_scratch_file()
    with scratch_scope(spark):
        scoped_paths = run_concurrently(spark, create_scratch_file, create_scratch_file)
        assert all(
            path.exists() and path.is_relative_to(spark.conf.get(SCRATCH_DIR_CONF))
            for path in scoped_paths
        )
    assert unscoped_path.exists() and not any(path.exists() for path in scoped_paths)


def test_scratch_dir_must_be_configured_on_a_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SCRATCH_DIR_CONF):
        new_scratch_path(cluster_session, "scratch")


def test_jdbc_scan_is_partitioned_by_time_and_repr_hides_password():
    # The URL and password are dummy test values.
    database = Database(
        "jdbc:postgresql://db.invalid/sensors",
        connections=4,
        properties={"password": "made-up"},
    )
    options = database.scan_options(NOON - DAY, NOON)

    assert (options["partitionColumn"], options["numPartitions"]) == ("read_at", "4")
    assert (options["lowerBound"], options["upperBound"]) == (
        "2024-06-09 12:00:00",
        "2024-06-10 12:00:00",
    )
    assert options["password"] not in repr(database)
