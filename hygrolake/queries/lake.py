"""Queries that load readings into the bronze and silver layers and audit both."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hygrolake.functions.times import timestamp_ntz_literal
from hygrolake.operators.joins import hint_join_by_size
from hygrolake.plans import compaction, export, lake_audits, silver
from hygrolake.plans.lake import Lake, archive_readings, read_local_month
from hygrolake.plans.silver import SENSOR_MONTH
from hygrolake.queries import snapshot
from hygrolake.queries.snapshot import NOW
from hygrolake.sources import fleet_export
from hygrolake.sources.logger_stores import LoggerStores, parse_good_lines
from hygrolake.sources.scratch import new_scratch_path
from hygrolake.sources.tables import MEASURES

# When the first export and the interrupted second one run in `export_restart_recovery`.
FIRST_EXPORT_AT = datetime(2024, 10, 1)
INTERRUPTED_EXPORT_AT = datetime(2024, 11, 1)

_PARTITIONED_READING_COLUMNS = [*SENSOR_MONTH, "read_at", *MEASURES]


def export_bronze_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the readings after the saved watermarks as gzip CSV, advance the watermarks, and read the files back."""
    lake = _create_scratch_lake(spark)
    marks = lake.export_marks(initial=snapshot.table(spark, data_dir, "export_marks"))
    export.export_readings(snapshot.readings(spark, data_dir), lake.bronze_path, marks)
    return fleet_export.read(spark, lake.bronze_path).select(
        *_PARTITIONED_READING_COLUMNS
    )


def export_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover from an export that saved no watermarks, and show that bronze gets duplicates but silver does not.

    The second of three exports is interrupted after writing its files. Returns row counts for both layers.
    """
    lake = _create_scratch_lake(spark)
    readings = snapshot.readings(spark, data_dir)
    marks = lake.export_marks()

    def get_inserted_before(cutoff: datetime) -> DataFrame:
        return readings.where(col("inserted_at") < timestamp_ntz_literal(cutoff))

    export.export_readings(
        get_inserted_before(FIRST_EXPORT_AT), lake.bronze_path, marks
    )
    fleet_export.append(
        export.get_pending_readings(
            get_inserted_before(INTERRUPTED_EXPORT_AT), marks.read()
        ),
        lake.bronze_path,
    )
    export.export_readings(readings, lake.bronze_path, marks)
    lake.merge_export()
    return lake_audits.layer_counts(
        fleet_export.read(spark, lake.bronze_path), lake.silver.read()
    )


def export_watermark_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sensor's export backlog, its watermark state, and the watermark that the next export will save."""
    return export.summarize_backlog(
        snapshot.readings(spark, data_dir),
        snapshot.table(spark, data_dir, "export_marks"),
    )


def export_lost_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the late-arriving readings that a nightly watermark-based export never picks up."""
    return export.find_missed_readings(snapshot.readings(spark, data_dir))


def export_overlap_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving readings that each candidate export overlap would recover, to help choose one."""
    return export.overlap_backtest(snapshot.readings(spark, data_dir))


def silver_build_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from all logger files: parse them, quarantine invalid lines and deduplicate the rest."""
    lake = _create_scratch_lake(spark)
    silver.build(
        _load_logger_stores(spark, data_dir),
        lake.silver,
        lake.silver_marks(),
        lake.quarantine_path,
    )
    return lake.silver.read().select(*_PARTITIONED_READING_COLUMNS)


def silver_merge_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver up to the saved watermarks, merge the files after them, and return the rebuilt sensor-months."""
    lake = _create_scratch_lake(spark)
    stores = _load_logger_stores(spark, data_dir)
    marks = lake.silver_marks(initial=snapshot.table(spark, data_dir, "silver_marks"))
    silver.bootstrap_from_marks(stores, lake.silver, marks, lake.quarantine_path)
    rebuilt_months = silver.merge_new_files(
        stores, lake.silver, marks, lake.quarantine_path
    )
    return (
        lake.silver.read()
        .join(hint_join_by_size(rebuilt_months), SENSOR_MONTH, "left_semi")
        .select(*_PARTITIONED_READING_COLUMNS)
    )


def silver_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from the logger files, and backfill the readings missing from those files."""
    table = _create_scratch_lake(spark).silver
    table.overwrite(
        silver.first_lines(parse_good_lines(_load_logger_stores(spark, data_dir).files))
    )
    silver.backfill(snapshot.readings(spark, data_dir), table)
    return table.read().select(*_PARTITIONED_READING_COLUMNS, "origin")


def lake_end_to_end(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Run export, silver merge, marts and data tests on an empty lake, and return the daily mart."""
    lake = _create_scratch_lake(spark)
    lake.run(snapshot.readings(spark, data_dir), now)
    return lake.warehouse().model("daily_summary")


def lake_takeover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an existing lake from its watermarks, rebuild silver from both bronze sources, and resume again."""
    lake = _create_scratch_lake(spark)
    stores = _load_logger_stores(spark, data_dir)
    readings = snapshot.readings(spark, data_dir)
    export_marks = lake.export_marks(
        initial=snapshot.table(spark, data_dir, "export_marks")
    )
    silver_marks = lake.silver_marks(
        initial=snapshot.table(spark, data_dir, "silver_marks")
    )

    def run_incremental_load() -> None:
        export.export_readings(readings, lake.bronze_path, export_marks)
        lake.merge(stores, silver_marks)

    silver.bootstrap_from_marks(stores, lake.silver, silver_marks, lake.quarantine_path)
    run_incremental_load()
    lake.rebuild_silver(stores, silver_marks)
    run_incremental_load()
    return lake.silver.read().select(*_PARTITIONED_READING_COLUMNS)


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the logger files into one per sensor and month, and read their lines back in order."""
    lake = _create_scratch_lake(spark)
    compacted = compaction.compact(
        _load_logger_stores(spark, data_dir),
        f"{lake.root}/compacted",
        lake.quarantine_path,
    )
    return compaction.read_numbered_readings(compacted).select(
        *SENSOR_MONTH, "line_no", "object_key", "read_at", *MEASURES
    )


def lake_local_month_scan(
    spark: SparkSession, data_dir: str, year: int = 2024, month: int = 10
) -> DataFrame:
    """Write the readings partitioned by UTC month, and read one local month back with partition pruning."""
    return read_local_month(
        archive_readings(
            snapshot.readings(spark, data_dir), new_scratch_path(spark, "archive")
        ),
        year,
        month,
    )


def bronze_pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the inputs of the next silver merge: the new files and all other files in the affected months."""
    return lake_audits.find_pending_files(
        _load_logger_stores(spark, data_dir),
        snapshot.table(spark, data_dir, "silver_marks"),
    )


def bronze_skipped_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the files that a nightly key-based merge skips, and whether a later rebuild of their month recovered them."""
    return lake_audits.find_skipped_files(_load_logger_stores(spark, data_dir))


def bronze_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each logger file's valid, invalid and wrong-partition lines, and quarantine the invalid ones."""
    return lake_audits.audit_files(
        _load_logger_stores(spark, data_dir),
        _create_scratch_lake(spark).quarantine_path,
    )


def bronze_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duplicate timestamps in bronze that silver drops, and whether their values conflict."""
    return lake_audits.duplicate_report(_load_logger_stores(spark, data_dir))


def source_lake_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the readings table with bronze, reporting what is delivered, pending, missing or has no source row."""
    marks = snapshot.table(spark, data_dir, "export_marks")
    return lake_audits.reconcile(
        snapshot.readings(spark, data_dir), _load_logger_stores(spark, data_dir), marks
    )


def approx_partition_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month partition's row count and cheap approximate distinct counts of its sensors and readings."""
    return lake_audits.partition_sizes(snapshot.readings(spark, data_dir))


def _create_scratch_lake(spark: SparkSession) -> Lake:
    return Lake(spark, new_scratch_path(spark, "lake"))


def _load_logger_stores(spark: SparkSession, data_dir: str) -> LoggerStores:
    return LoggerStores.from_table(snapshot.table(spark, data_dir, "bronze_files"))
