"""Bronze exports written by this library: gzip CSV with a header and ISO timestamps, under `year=YYYY/month=MM`.

Data is not partitioned by sensor, so the file count scales with data volume rather than fleet size.
No cleaning is applied; NaN, infinities and duplicates survive the round trip.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from hygrolake.functions.times import with_month_partition_columns
from hygrolake.sources.files import exists, list_dir
from hygrolake.sources.partitioned import MONTH_PARTITION_COLUMNS, repartition_by_range
from hygrolake.sources.storage import appending, empty_df, balance_file_scan
from hygrolake.sources.tables import MEASURES, SCHEMAS

# Spark's default format would truncate timestamps to milliseconds.
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Gzip is not splittable (one task reads the whole file), so cap the number of records per file.
CSV_OPTIONS = {
    "header": "true",
    "compression": "gzip",
    "timestampNTZFormat": ISO_FORMAT,
    "maxRecordsPerFile": "500000",
}

_SCHEMA = f"{SCHEMAS['readings']}, year string, month string"
LISTING_SCHEMA = "file string, length bigint"

_STREAM_METADATA_DIR = "_spark_metadata"
_GLOB_SIGN = re.compile(r"[\\*?{}\[\]]")
_ESCAPED = r"\\\g<0>"


def prepare_for_export(readings_df: DataFrame) -> DataFrame:
    """Convert readings to the export schema. Timestamps must be non-null.

    Range partitioning by timestamp limits each task to a few output partitions and spreads a large month across tasks.
    """
    export_df = readings_df.select(
        "sensor_id", col("read_at").alias("timestamp"), *MEASURES, "inserted_at"
    )
    return with_month_partition_columns(
        repartition_by_range(export_df, "timestamp"), "timestamp"
    )


def validate_writer_type(spark: SparkSession, path: str, is_stream: bool) -> None:
    """Reject mixed batch and streaming output. Readers of a streaming sink only see files in its metadata log."""
    names = list_dir(spark, path)
    has_stream_metadata = _STREAM_METADATA_DIR in names
    if has_stream_metadata != is_stream and (
        has_stream_metadata or any("=" in name for name in names)
    ):
        raise FileExistsError(
            f"{path} is fed by a {'stream' if has_stream_metadata else 'batch'} export. Use another lake."
        )


def append(readings_df: DataFrame, path: str) -> None:
    """Append readings as new files, each sorted by time, leaving existing files intact. Timestamps must be non-null."""
    validate_writer_type(readings_df.sparkSession, path, is_stream=False)
    sorted_df = prepare_for_export(readings_df).sortWithinPartitions(
        *MONTH_PARTITION_COLUMNS, "timestamp"
    )
    appending(sorted_df).options(**CSV_OPTIONS).partitionBy(
        *MONTH_PARTITION_COLUMNS
    ).csv(path)


def read(
    spark: SparkSession, path: str, files: Sequence[str] | None = None
) -> DataFrame:
    """Load exported readings with their partition columns, optionally restricted to `files` from `listing`."""
    if not exists(spark, path):
        return empty_df(spark, _SCHEMA)
    paths = (
        path
        if files is None
        else [f"{path}/{_GLOB_SIGN.sub(_ESCAPED, file)}" for file in files]
    )
    reader = spark.read.schema(_SCHEMA.replace("read_at", "timestamp")).option(
        "basePath", path
    )
    export_df = reader.csv(paths, header=True, enforceSchema=False, mode="FAILFAST")
    return balance_file_scan(export_df).withColumnRenamed("timestamp", "read_at")


def listing(spark: SparkSession, path: str) -> DataFrame:
    """List the relative path (`file`) and `length` of every committed file without opening it."""
    if not exists(spark, path):
        return empty_df(spark, LISTING_SCHEMA)
    return spark.read.load(path, "binaryFile").select(
        substring_index("path", "/", -3).alias("file"), "length"
    )
