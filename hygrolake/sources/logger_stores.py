"""Bronze files uploaded by the loggers: one store of gzip CSV files per sensor, partitioned by month.

Files may be hand-edited or truncated during upload, so every line is validated. A valid line has an
ISO timestamp (UTC unless it includes an offset) and three numeric fields that may be empty or `nan`.
"""

import gzip
import zlib
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    isnotnull,
    left,
    length,
    lit,
    pandas_udf,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    right,
    split,
    substring,
    substring_index,
    unix_micros,
    url_decode,
    when,
)

from hygrolake.functions.columns import alias_columns
from hygrolake.functions.measures import nan_to_null
from hygrolake.functions.times import from_epoch_micros
from hygrolake.sources.partitioned import MONTH_PARTITION_COLUMNS
from hygrolake.sources.scratch import materialize
from hygrolake.sources.storage import appending, load_recursive
from hygrolake.sources.tables import MEASURES

# Logger file format: CSV header, object key pattern and field patterns.
HEADER = "timestamp,temperature_c,temperature_f,humidity_percent"
FILE_KEY_PATTERN = r"\Araw/readings/year=(\d{4})/month=(\d{2})/[^/]+\.csv\.gz\z"
DATETIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)"
_NUMBER_PATTERN = r"(?:-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?|nan|)"
_GOOD_LINE_PATTERN = rf"\A{DATETIME_PATTERN}(?:\.\d{{1,6}})?{_UTC_OFFSET_PATTERN}?,{_NUMBER_PATTERN},{_NUMBER_PATTERN},{_NUMBER_PATTERN}\r?\z"

BAD_LINE_SCHEMA = "sensor_id bigint, object_key string, line_no int, line string"
_BAD_LINE_COLUMNS = ["sensor_id", "object_key", "line_no", "line"]


@dataclass(frozen=True)
class LoggerStores:
    """Data files from all loggers, with `sensor_id`, `object_key` and the `year` and `month` partition columns.

    `listing` adds `uploaded_at` without opening any files. `files` adds the file contents as `body`.
    """

    listing: DataFrame
    files: DataFrame

    @classmethod
    def from_table(cls, objects_df: DataFrame) -> "LoggerStores":
        """Build from a DataFrame with `sensor_id`, `object_key`, `uploaded_at` and `body` columns."""
        files_df = _filter_data_files(objects_df)
        return cls(
            files_df.drop("body"), _ensure_parallelism(files_df.drop("uploaded_at"))
        )

    @classmethod
    def from_folder(
        cls, spark: SparkSession, root: str, sensor_id: int | None = None
    ) -> "LoggerStores":
        """Load gzip files from `<root>/sensor_id=<id>/<object key>`, or `<root>/<object key>` if `sensor_id` is given.

        A file that cannot be decompressed yields one invalid line, so it is quarantined without blocking other files.
        """
        path_col = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
        if sensor_id is None:
            sensor_id_col, object_key_col = (
                regexp_extract(path_col, r".*/sensor_id=(-?\d+)/(.*)", group)
                for group in (1, 2)
            )
        else:
            sensor_id_col = lit(sensor_id)
            object_key_col = regexp_extract(path_col, r".*/(raw/readings/.*)", 1)
        objects_df = spark.read.load(
            root, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.csv.gz"
        ).select(
            sensor_id_col.try_cast("bigint").alias("sensor_id"),
            object_key_col.alias("object_key"),
            from_epoch_micros(unix_micros("modificationTime")).alias("uploaded_at"),
            _decompress_gzip("content").alias("body"),
        )
        return cls.from_table(objects_df)

    def where(self, condition: Column) -> "LoggerStores":
        """Filter files by a condition on sensor ID, object key or partition columns."""
        return LoggerStores(self.listing.where(condition), self.files.where(condition))


def explode_lines(files_df: DataFrame) -> DataFrame:
    """Explode files into one row per `line`, with a 1-based `line_no` and `is_data` and `is_good` flags.

    Headers and empty lines are not data. An empty file yields one empty line. CRLF lines keep their
    trailing CR, because splitting on a single character is much faster.
    """
    line = col("line")
    is_after_header = col("position") > 0
    has_valid_date = (
        substring("line", 1, len("YYYY-MM-DD")).try_cast("date").isNotNull()
    )
    return (
        files_df.select("*", posexplode(split("body", "\n")).alias("position", "line"))
        .withColumns(
            {
                "line_no": col("position") + 1,
                "is_data": is_after_header & ~line.isin("", "\r"),
                "is_good": is_after_header
                & line.rlike(_GOOD_LINE_PATTERN)
                & has_valid_date,
            }
        )
        .drop("body", "position")
    )


def parse_line_timestamp() -> Column:
    """Parse the timestamp of a valid `line` and normalize it to UTC."""
    timestamp_str = substring_index("line", ",", 1)
    offset_sign = substring(timestamp_str, -len("+HH:MM"), 1)
    offset = right(timestamp_str, lit(len("+HH:MM"))).try_cast(
        "interval hour to minute"
    )
    adjusted_timestamp = (
        left(timestamp_str, length(timestamp_str) - len("+HH:MM")).try_cast(
            "timestamp_ntz"
        )
        - offset
    )
    return when(offset_sign.isin("+", "-"), adjusted_timestamp).otherwise(
        timestamp_str.try_cast("timestamp_ntz")
    )


def line_text() -> Column:
    """Strip the trailing carriage return from `line`."""
    return regexp_replace("line", r"\r\z", "")


def parse_good_lines(files_df: DataFrame) -> DataFrame:
    """Parse valid lines into readings with their source file and line number. Empty fields and `nan` become null."""
    return _parse_readings(explode_lines(files_df).where("is_good"))


def bad_lines(files_df: DataFrame) -> DataFrame:
    """Return the invalid lines to quarantine, with their full text, source file and line number."""
    return (
        explode_lines(files_df)
        .where(col("is_data") & ~col("is_good"))
        .withColumn("line", line_text())
        .select(*_BAD_LINE_COLUMNS)
    )


def parse_good_and_bad_lines(files_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the results of `parse_good_lines` and `bad_lines`, materialized in a single pass over the files."""
    is_good = col("is_good")
    line_cols = {
        "bad_line": when(~is_good, line_text()),
        "line": when(is_good, col("line")),
    }
    parsed_df = materialize(
        _parse_readings(
            explode_lines(files_df).where("is_data").withColumns(line_cols), "bad_line"
        )
    )
    bad_lines_df = parsed_df.where(isnotnull("bad_line")).withColumnRenamed(
        "bad_line", "line"
    )
    return parsed_df.where(isnotnull("read_at")).drop("bad_line"), bad_lines_df.select(
        *_BAD_LINE_COLUMNS
    )


def quarantine(bad_lines_df: DataFrame, path: str, run_id: int | str) -> None:
    """Append invalid lines to `<path>/run=<run_id>`, skipping any already quarantined under `path`."""
    existing_df = load_recursive(bad_lines_df.sparkSession, path, BAD_LINE_SCHEMA)
    appending(
        bad_lines_df.select(*_BAD_LINE_COLUMNS).join(
            existing_df.hint("merge"), _BAD_LINE_COLUMNS, "left_anti"
        )
    ).parquet(f"{path}/run={run_id}")


def _parse_readings(lines_df: DataFrame, *extra_cols: str) -> DataFrame:
    measure_cols = {
        name: nan_to_null(get("fields", index).try_cast("double"))
        for index, name in enumerate(MEASURES, 1)
    }
    fields_df = lines_df.withColumns(
        {"read_at": parse_line_timestamp(), "fields": split("line", ",")}
    )
    return fields_df.select(
        "sensor_id",
        *MONTH_PARTITION_COLUMNS,
        "read_at",
        *alias_columns(measure_cols),
        "object_key",
        "line_no",
        *extra_cols,
    )


def _decompress_gzip(content_col: str) -> Column:
    """Decompress gzip bytes to text. Spark's built-in readers either fail on a corrupt file or skip it silently."""

    def decompress(compressed: bytes) -> str:
        try:
            return gzip.decompress(compressed).decode(errors="replace")
        except (OSError, EOFError, zlib.error) as error:
            return f"\nThe file could not be unzipped: {error}"

    @pandas_udf("string")
    def decompress_udf(contents: pd.Series) -> pd.Series:
        return contents.map(decompress)

    return decompress_udf(content_col)


def _ensure_parallelism(files_df: DataFrame) -> DataFrame:
    """Repartition before parsing if there are few input splits, since one compressed split holds millions of lines."""
    num_cores = files_df.sparkSession.sparkContext.defaultParallelism
    return (
        files_df.repartition(num_cores, "sensor_id", "object_key")
        if 2 * files_df.rdd.getNumPartitions() < num_cores
        else files_df
    )


def _filter_data_files(objects_df: DataFrame) -> DataFrame:
    partition_cols = {
        name: regexp_extract("object_key", FILE_KEY_PATTERN, group)
        for group, name in enumerate(MONTH_PARTITION_COLUMNS, 1)
    }
    return objects_df.where(col("object_key").rlike(FILE_KEY_PATTERN)).withColumns(
        partition_cols
    )
