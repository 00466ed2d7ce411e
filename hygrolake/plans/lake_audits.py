"""Data lake audits: pending and skipped files, malformed lines, duplicates and row count reconciliation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_date,
    when,
    xxhash64,
)

from hygrolake.functions.times import (
    day_of,
    start_of_month,
    with_month_partition_columns,
)
from hygrolake.operators.joins import hint_join_by_size, hint_shuffle_join
from hygrolake.plans import export, silver
from hygrolake.plans.silver import SENSOR_MONTH
from hygrolake.sources.logger_stores import (
    LoggerStores,
    bad_lines,
    parse_good_lines,
    parse_line_timestamp,
    explode_lines,
)
from hygrolake.sources.scratch import materialize
from hygrolake.sources.storage import overwrite_table
from hygrolake.sources.tables import MEASURES

# Distinct counts use 2**14 registers, for a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14


def find_pending_files(stores: LoggerStores, watermarks: DataFrame) -> DataFrame:
    """List the files the next silver merge will read, whether each is new, and the watermark it will commit."""
    months = silver.affected_months(stores, watermarks).select(
        *SENSOR_MONTH,
        "last_key",
        F.max("object_key").over(Window.partitionBy("sensor_id")).alias("next_mark"),
    )
    is_new = col("object_key") > col("last_key")
    return stores.listing.join(hint_shuffle_join(months), SENSOR_MONTH).select(
        "sensor_id", "object_key", "year", "month", is_new.alias("is_new"), "next_mark"
    )


def find_skipped_files(stores: LoggerStores) -> DataFrame:
    """Find late-arriving files that a nightly merge skips because their key is at or below the watermark.

    `recovered_on` is the first night on which another, detected file triggered a rebuild of their month.
    The windows run over nightly aggregates rather than files, so their size is bounded by the date range.
    """
    files = stores.listing.withColumn("night", day_of("uploaded_at"))
    frame_start = Window.unboundedPreceding
    watermark_window = (
        Window.partitionBy("sensor_id")
        .orderBy(unix_date("night"))
        .rangeBetween(frame_start, -1)
    )
    recovery_window = Window.partitionBy(*SENSOR_MONTH).orderBy(desc("night"))
    is_detected = isnull("mark") | (col("greatest_key") > col("mark"))
    nightly_watermarks = (
        files.groupBy(*SENSOR_MONTH, "night")
        .agg(F.max("object_key").alias("greatest_key"))
        .withColumn("mark", F.max("greatest_key").over(watermark_window))
        .withColumn(
            "recovered_on", F.min(when(is_detected, col("night"))).over(recovery_window)
        )
    )
    return (
        files.join(hint_shuffle_join(nightly_watermarks), [*SENSOR_MONTH, "night"])
        .where(col("object_key") <= col("mark"))
        .select("sensor_id", "object_key", "mark", "recovered_on")
    )


def audit_files(stores: LoggerStores, quarantine_path: str) -> DataFrame:
    """Return each file's time range and its counts of valid, malformed and wrong-partition lines.

    Malformed lines are written to `<quarantine_path>/run=audit`. Only files that contain any are parsed again.
    """
    file_keys = ["sensor_id", "object_key"]
    year = col("year").cast("int")
    month = col("month").cast("int")
    audit = materialize(
        explode_lines(stores.files)
        .withColumn("read_at", when(col("is_good"), parse_line_timestamp()))
        .groupBy(*file_keys)
        .agg(
            count("read_at").alias("good_lines"),
            (count_if("is_data") - count("read_at")).alias("bad_lines"),
            count_if((F.year("read_at") != year) | (F.month("read_at") != month)).alias(
                "misfiled_lines"
            ),
            F.min("read_at").alias("first_read_at"),
            F.max("read_at").alias("last_read_at"),
        )
    )
    bad_files = hint_join_by_size(audit.where(col("bad_lines") > 0).select(*file_keys))
    overwrite_table(
        bad_lines(stores.files.join(bad_files, file_keys, "left_semi")),
        f"{quarantine_path}/run=audit",
    )
    return audit


def duplicate_report(stores: LoggerStores) -> DataFrame:
    """Report duplicate timestamps per sensor and month, with their distinct file and version counts.

    A plain count finds the duplicate keys first, so the distinct counts run on only a small fraction of rows.
    """
    dedup_keys = ["read_at", *SENSOR_MONTH]
    readings = parse_good_lines(stores.files)
    duplicates = (
        readings.groupBy(*dedup_keys)
        .agg(count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    return (
        readings.join(hint_join_by_size(materialize(duplicates)), dedup_keys)
        .groupBy(*SENSOR_MONTH, "read_at", "copies")
        .agg(
            count_distinct("object_key").alias("file_count"),
            count_distinct(struct(*MEASURES)).alias("versions"),
            F.min("object_key").alias("kept_key"),
        )
    )


def reconcile(
    readings: DataFrame, stores: LoggerStores, export_watermarks: DataFrame
) -> DataFrame:
    """Compare source to bronze: count matched, pending, missing and lake-only timestamps per sensor and UTC month."""
    source = export.with_watermark(
        readings.where(isnotnull("read_at")), export_watermarks
    ).select(
        "sensor_id", "read_at", (col("read_at") > col("watermark")).alias("is_pending")
    )
    lake = parse_good_lines(stores.files).select(
        "sensor_id", "read_at", lit(True).alias("in_lake")
    )
    in_source = isnotnull("is_pending")
    in_lake = isnotnull("in_lake")
    is_pending = col("is_pending")
    return (
        source.unionByName(lake, allowMissingColumns=True)
        .groupBy("sensor_id", "read_at")
        .agg(F.max("is_pending").alias("is_pending"), F.max("in_lake").alias("in_lake"))
        .groupBy("sensor_id", start_of_month("read_at").alias("month"))
        .agg(
            count_if(in_lake & in_source).alias("matched"),
            count_if(~in_lake & is_pending).alias("pending"),
            count_if(~in_lake & ~is_pending).alias("missing"),
            count_if(~in_source).alias("lake_only"),
        )
    )


def folder_contents(layer: DataFrame) -> DataFrame:
    """Return a layer's row count and time range per sensor and month partition."""
    return layer.groupBy(*SENSOR_MONTH).agg(
        count("*").alias("row_count"),
        F.min("read_at").alias("first_read_at"),
        F.max("read_at").alias("last_read_at"),
    )


def layer_counts(bronze_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Count each layer's rows per sensor and month partition. The difference is the duplicates dropped in silver."""
    is_bronze = col("is_bronze")
    return (
        bronze_df.select(*SENSOR_MONTH, lit(True).alias("is_bronze"))
        .union(silver_df.select(*SENSOR_MONTH, lit(False)))
        .groupBy(*SENSOR_MONTH)
        .agg(
            count_if(is_bronze).alias("bronze_rows"),
            count_if(~is_bronze).alias("silver_rows"),
        )
    )


def partition_sizes(readings: DataFrame) -> DataFrame:
    """Return the exact row count and approximate counts of sensors and deduplicated readings per UTC month."""
    sensor_sketch = hll_sketch_agg("sensor_id", _HLL_LG_CONFIG_K)
    reading_sketch = hll_sketch_agg(xxhash64("sensor_id", "read_at"), _HLL_LG_CONFIG_K)
    sizes = (
        readings.where(isnotnull("read_at"))
        .groupBy(start_of_month("read_at").alias("first_day"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_estimate(sensor_sketch).alias("approx_sensors"),
            hll_sketch_estimate(reading_sketch).alias("approx_distinct_readings"),
        )
    )
    return with_month_partition_columns(sizes, "first_day").select(
        "year", "month", "row_count", "approx_sensors", "approx_distinct_readings"
    )
