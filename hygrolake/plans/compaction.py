"""Compact the loggers' small bronze files into larger files per sensor and month."""

import logging
import re
import uuid
from collections.abc import Iterator
from posixpath import dirname
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    format_string,
    lit,
    regexp_extract,
    row_number,
    sort_array,
    struct,
)

from hygrolake.plans.silver import SENSOR_MONTH
from hygrolake.runtime import run_concurrently
from hygrolake.sources.files import qualify_path, has_flag, list_dir, set_flag
from hygrolake.sources.logger_stores import (
    HEADER,
    LoggerStores,
    parse_good_lines,
    line_text,
    explode_lines,
    quarantine,
)
from hygrolake.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

MAX_LINES_PER_FILE = 100_000

# Name each compacted file after the position of its first line, so sorting by object key preserves line order.
_COMPACTED_KEY_FORMAT = "raw/readings/year=%s/month=%s/compacted_%012d.csv.gz"
_FILE_KEY_COLUMNS = [*SENSOR_MONTH, "object_key"]


def compact(
    stores: LoggerStores,
    path: str,
    quarantine_path: str,
    lines_per_file: int = MAX_LINES_PER_FILE,
) -> LoggerStores:
    """Copy all valid lines into new stores at `<path>/sensor_id=<id>` and return those stores.

    Each sensor-month is ordered by object key and line number, then split into files of `lines_per_file`
    lines; the last may be shorter. They produce the same silver data but have different object keys, so
    merge them with fresh progress marks. Invalid lines are quarantined and the source files are left in
    place. `path` must be a new directory or the output of an interrupted compaction.
    """
    spark = stores.files.sparkSession
    unfinished_flag = f"{path}/_UNFINISHED"
    if list_dir(spark, path) and not has_flag(spark, unfinished_flag):
        raise FileExistsError(
            f"{path} is in use. Compacted stores need a folder of their own."
        )
    set_flag(spark, unfinished_flag)
    with scratch_scope(spark):
        data_lines = explode_lines(stores.files).where("is_data")
        lines = materialize(
            data_lines.select(
                *_FILE_KEY_COLUMNS, "line_no", "is_good", line_text().alias("line")
            )
        )
        file_count, _ = run_concurrently(
            spark,
            lambda: _write_files(
                _build_compacted_files(lines.where("is_good"), lines_per_file),
                qualify_path(spark, path),
            ),
            lambda: quarantine(
                lines.where(~col("is_good")), quarantine_path, "compaction"
            ),
        )
    set_flag(spark, unfinished_flag, False)
    log.info("Compacted bronze into %d files in %s", file_count, path)
    return LoggerStores.from_folder(spark, path)


def read_numbered_readings(compacted: LoggerStores) -> DataFrame:
    """Read compacted stores, setting `line_no` to each reading's 1-based position in its sensor-month."""
    start_position = regexp_extract("object_key", r"(\d+)\.csv\.gz\z", 1).cast("bigint")
    return parse_good_lines(compacted.files).withColumn(
        "line_no", start_position + col("line_no") - 2
    )


def _build_compacted_files(valid_lines: DataFrame, lines_per_file: int) -> DataFrame:
    """Return the `sensor_id`, `object_key` and `body` of each compacted file.

    Lines are numbered within their source file, and only per-file line counts are summed across a month.
    No task holds more than one source or output file, even for a heavily skewed sensor.
    """
    month_window = Window.partitionBy(*SENSOR_MONTH).orderBy("object_key")
    offsets = (
        valid_lines.groupBy(*_FILE_KEY_COLUMNS)
        .count()
        .withColumn("before", F.sum("count").over(month_window) - col("count"))
    )
    position = col("before") + row_number().over(
        Window.partitionBy(*_FILE_KEY_COLUMNS).orderBy("line_no")
    )
    numbered_lines = valid_lines.join(
        offsets.hint("merge"), _FILE_KEY_COLUMNS
    ).withColumn("place", position)
    start_position = col("place") - (col("place") - 1) % lines_per_file
    sorted_lines = sort_array(collect_list(struct("place", "line")))["line"]
    return (
        numbered_lines.groupBy(*SENSOR_MONTH, start_position.alias("first"))
        .agg(concat_ws("\n", lit(HEADER), sorted_lines, lit("")).alias("body"))
        .select(
            "sensor_id",
            format_string(_COMPACTED_KEY_FORMAT, "year", "month", "first").alias(
                "object_key"
            ),
            "body",
        )
    )


def _write_files(files: DataFrame, root_uri: str) -> int:
    """Write each file to its object key and return the file count. The write is idempotent.

    Spark's writers do not support custom file paths, so tasks write through Arrow's file systems, which
    support shared disks, HDFS, S3 and GCS. Each file is written to a temporary path and renamed when complete.
    """
    scheme, authority, root_path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", root_uri
    ).groups("")
    arrow_uri = f"{scheme.replace('s3a', 's3')}://{authority}{quote(root_path)}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = FileSystem.from_uri(arrow_uri)
        for batch in batches:
            for sensor_id, key, body in zip(*batch.columns):
                path = f"{base_path}/sensor_id={sensor_id}/{key}"
                temp_path = f"{dirname(path)}/.{uuid.uuid4().hex}.tmp"
                file_system.create_dir(dirname(path))
                with file_system.open_output_stream(
                    temp_path, compression="gzip"
                ) as stream:
                    stream.write(body.as_buffer())
                file_system.move(temp_path, path)
            yield batch.select(["sensor_id"])

    return files.mapInArrow(write_partition, "sensor_id bigint").count()
