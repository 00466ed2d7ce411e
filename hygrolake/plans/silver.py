"""The silver layer: one row per sensor, partition month and timestamp, in Parquet sorted by sensor and time.

Rows from logger stores retain their source `object_key`, and deduplication keeps the first line by key
and line number. Rows from the readings table or its export only fill in missing timestamps.
"""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
)

from hygrolake.functions.measures import nan_to_null
from hygrolake.functions.times import with_month_partition_columns
from hygrolake.operators.joins import hint_join_by_size, lookup_join, hint_shuffle_join
from hygrolake.operators.ranking import first_per_key
from hygrolake.runtime import run_concurrently
from hygrolake.sources import fleet_export
from hygrolake.sources.files import exists
from hygrolake.sources.logger_stores import (
    LoggerStores,
    parse_good_and_bad_lines,
    quarantine,
)
from hygrolake.sources.marks import (
    SILVER_FIELD,
    ProgressStore,
    advance,
    parse_last_keys,
)
from hygrolake.sources.partitioned import MONTH_PARTITION_COLUMNS, PartitionedTable
from hygrolake.sources.scratch import materialize, scratch_scope
from hygrolake.sources.storage import column_names, balance_file_scan
from hygrolake.sources.tables import MEASURES

log = logging.getLogger(__name__)

SCHEMA = (
    "sensor_id bigint, year string, month string, read_at timestamp_ntz, temperature_c double, "
    "temperature_f double, humidity_percent double, object_key string, origin string"
)
SENSOR_MONTH = ["sensor_id", *MONTH_PARTITION_COLUMNS]

# The values of `origin`: a logger file, the fleet export, or a backfill from the readings table.
FROM_BRONZE = "bronze"
FROM_EXPORT = "export"
FROM_BACKFILL = "backfill"

# The timestamp comes first because Spark compares the first column as a sort prefix, without reading the rows.
_DEDUP_KEY = ["read_at", "sensor_id"]


def silver_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the silver table at `path`. Each month is bucketed by sensor, and each file covers a range of sensors."""
    return PartitionedTable(
        spark,
        path,
        SCHEMA,
        sort_by=("sensor_id", "read_at"),
        bucket_by="hash(sensor_id)",
    )


def first_lines(valid_lines: DataFrame) -> DataFrame:
    """Deduplicate valid logger lines into silver rows."""
    return first_per_key(
        _union_candidates(valid_lines),
        [*_DEDUP_KEY, *MONTH_PARTITION_COLUMNS],
        _line_order(),
    ).drop("line_no")


def build(
    stores: LoggerStores,
    silver: PartitionedTable,
    marks: ProgressStore,
    quarantine_path: str,
    exported: DataFrame | None = None,
) -> None:
    """Rebuild silver from all logger files and any `exported` readings, and advance the watermarks.

    Only reprocessed data is replaced: the logger rows of the sensors in `stores`, and the exported
    timestamps. All other existing rows are preserved, so a rebuild never loses data.
    """
    with scratch_scope(silver.spark):
        _rebuild_partitions(stores, silver, marks, quarantine_path, exported)
        _advance_marks(stores.listing, marks)


def bootstrap_from_marks(
    stores: LoggerStores,
    silver: PartitionedTable,
    marks: ProgressStore,
    quarantine_path: str,
) -> None:
    """Initialize silver from the files up to the watermarks, e.g. to take over a lake. Watermarks are not advanced."""
    saved_marks = marks.read()
    listing, files = (
        with_is_new(df, saved_marks).where(~col("is_new"))
        for df in (stores.listing, stores.files)
    )
    with scratch_scope(silver.spark):
        _rebuild_partitions(
            LoggerStores(listing, files), silver, marks, quarantine_path
        )


def with_is_new(files: DataFrame, marks: DataFrame) -> DataFrame:
    """Add the sensor's `last_key` (empty without a readable watermark) and flag files with a later key as `is_new`."""
    with_last_key = lookup_join(files, parse_last_keys(marks), "sensor_id").fillna(
        {"last_key": ""}
    )
    return with_last_key.withColumn("is_new", col("object_key") > col("last_key"))


def affected_months(stores: LoggerStores, marks: DataFrame) -> DataFrame:
    """Return the sensor-months that contain a new file, with the sensor's `last_key` and their maximum `object_key`."""
    new_files = with_is_new(stores.listing, marks).where("is_new")
    return new_files.groupBy(*SENSOR_MONTH, "last_key").agg(
        F.max("object_key").alias("object_key")
    )


def merge_new_files(
    stores: LoggerStores,
    silver: PartitionedTable,
    marks: ProgressStore,
    quarantine_path: str,
) -> DataFrame:
    """Rebuild each sensor-month that has a new file from all its files, and return those sensor-months.

    Other sensors' rows in the same buckets are preserved, and other buckets are not rewritten.
    """
    affected = materialize(affected_months(stores, marks.read()))
    months = silver.partitions_of(affected)
    log.info("Merging new files into %d months of %s", len(months), silver.path)
    if not months:
        return affected.select(*SENSOR_MONTH)

    affected_keys = hint_join_by_size(affected.select(*SENSOR_MONTH))
    partition_filter = concat(*MONTH_PARTITION_COLUMNS).isin(
        [year + month for year, month in months]
    )
    with scratch_scope(silver.spark):
        valid_lines, invalid_lines = parse_good_and_bad_lines(
            stores.files.where(partition_filter).join(affected_keys, SENSOR_MONTH)
        )

        def merge(existing: DataFrame) -> DataFrame:
            non_bronze_rows = existing.where(col("origin") != FROM_BRONZE).join(
                affected_keys, SENSOR_MONTH, "left_semi"
            )
            return _union_candidates(
                valid_lines,
                non_bronze_rows,
                existing.join(affected_keys, SENSOR_MONTH, "left_anti"),
            )

        run_id = marks.version() + 1
        run_concurrently(
            silver.spark,
            lambda: silver.rewrite(affected, merge, _line_order()),
            lambda: quarantine(invalid_lines, quarantine_path, run_id),
        )
    _advance_marks(affected, marks)
    return affected.select(*SENSOR_MONTH)


def upsert_lines(valid_lines: DataFrame, silver: PartitionedTable) -> None:
    """Upsert materialized valid lines into silver, in any arrival order. Only buckets with a superseded row are rewritten."""
    update_condition = isnull("stored.object_key") | (
        col("object_key") < col("stored.object_key")
    )
    silver.upsert(valid_lines, first_lines(valid_lines), _DEDUP_KEY, update_condition)


def backfill(
    readings: DataFrame, silver: PartitionedTable, origin: str = FROM_BACKFILL
) -> None:
    """Insert the readings missing from silver, keeping the earliest arrival per key. Existing files are not modified."""
    with scratch_scope(silver.spark):
        backfill_rows = _prepare_backfill_rows(readings, origin)
        silver.insert_missing(
            backfill_rows, backfill_rows, _DEDUP_KEY, _arrival_order()
        )


def merge_export(
    bronze_path: str, silver: PartitionedTable, manifest_path: str
) -> None:
    """Merge the fleet export's new files into silver.

    A manifest tracks the merged files, so a late-arriving file is detected regardless of its name or
    timestamp. New file names are collected to the driver, as Spark does for any files that it reads.
    """
    spark = silver.spark
    manifest = ProgressStore(spark, manifest_path, fleet_export.LISTING_SCHEMA)
    listing = fleet_export.listing(spark, bronze_path)
    if new_files := [
        row.file
        for row in listing.join(
            hint_shuffle_join(manifest.read()), listing.columns, "left_anti"
        ).collect()
    ]:
        backfill(fleet_export.read(spark, bronze_path, new_files), silver, FROM_EXPORT)
        manifest.save(listing)


def _union_candidates(valid_lines: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Tag valid lines as bronze and union them with `other_dfs` as candidates for deduplication."""
    candidates = valid_lines.withColumn("origin", lit(FROM_BRONZE))
    for df in other_dfs:
        candidates = candidates.unionByName(df, allowMissingColumns=True)
    return candidates


def _line_order() -> list[Column]:
    return [asc_nulls_last("object_key"), asc("line_no")]


def _prepare_backfill_rows(readings: DataFrame, origin: str) -> DataFrame:
    """Map readings to the silver schema, keeping duplicates and `inserted_at`. The source may be slow, so it is read once."""
    timestamped = readings.where(isnotnull("read_at")).select(
        *_DEDUP_KEY, *MEASURES, "inserted_at"
    )
    materialized = materialize(
        with_month_partition_columns(timestamped, "read_at").withColumns(
            {name: nan_to_null(name) for name in MEASURES}
        )
    )
    rows = balance_file_scan(materialized).withColumns(
        {"object_key": lit(None).cast("string"), "origin": lit(origin)}
    )
    return rows.select(*column_names(SCHEMA), "inserted_at")


def _arrival_order() -> list[Column]:
    return [asc("inserted_at"), *map(asc_nulls_last, MEASURES)]


def _rebuild_partitions(
    stores: LoggerStores,
    silver: PartitionedTable,
    marks: ProgressStore,
    quarantine_path: str,
    exported: DataFrame | None = None,
) -> None:
    (valid_lines, invalid_lines), backfill_dfs = run_concurrently(
        silver.spark,
        lambda: parse_good_and_bad_lines(stores.files),
        lambda: (
            [] if exported is None else [_prepare_backfill_rows(exported, FROM_EXPORT)]
        ),
    )
    dedup_order = _line_order() + (_arrival_order() if backfill_dfs else [])
    sensors_with_store = stores.listing.select(
        "sensor_id", lit(True).alias("has_store")
    ).distinct()

    def with_is_owned(existing: DataFrame) -> DataFrame:
        is_owned = isnotnull("has_store") & (col("origin") == FROM_BRONZE)
        return (
            lookup_join(existing, sensors_with_store, "sensor_id")
            .withColumn("is_owned", is_owned)
            .drop("has_store")
        )

    def merge(existing: DataFrame) -> DataFrame:
        # Nulls sort first, so setting `line_no` ranks an existing row after one re-read from the export.
        retained_rows = (
            with_is_owned(existing)
            .where(~col("is_owned"))
            .drop("is_owned")
            .withColumn("line_no", lit(0))
        )
        return _union_candidates(valid_lines, retained_rows, *backfill_dfs)

    def write_silver() -> None:
        if not exists(silver.spark, silver.path):
            silver.overwrite(_union_candidates(valid_lines, *backfill_dfs), dedup_order)
            return
        silver.recover()
        sources = (
            valid_lines,
            *backfill_dfs,
            with_is_owned(silver.read()).where("is_owned"),
        )
        silver.rewrite(
            reduce(DataFrame.union, (df.select(*SENSOR_MONTH) for df in sources)),
            merge,
            dedup_order,
        )

    run_concurrently(
        silver.spark,
        write_silver,
        lambda: quarantine(invalid_lines, quarantine_path, marks.version() + 1),
    )


def _advance_marks(files: DataFrame, marks: ProgressStore) -> None:
    """Advance each sensor's watermark. This runs last, so a retry after an earlier failure repeats the same writes."""
    max_keys = files.groupBy("sensor_id").agg(F.max("object_key").alias("object_key"))
    advance(marks, max_keys, SILVER_FIELD, col("object_key"))
