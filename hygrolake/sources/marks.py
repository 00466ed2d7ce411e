"""JSON checkpoints (marks) that track the progress of incremental jobs."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    json_array_length,
    lit,
    regexp_extract,
    schema_of_variant,
    struct,
    to_json,
    when,
)

from hygrolake.sources.files import has_flag, list_dir, set_flag
from hygrolake.sources.fleet_export import ISO_FORMAT
from hygrolake.sources.logger_stores import DATETIME_PATTERN
from hygrolake.sources.storage import column_names, empty_df, single_row_df
from hygrolake.sources.tables import SCHEMAS

# JSON fields that hold the high-water mark in a sensor's export and silver checkpoints.
EXPORT_FIELD = "last_exported_timestamp"
SILVER_FIELD = "last_key"

_VERSION_PREFIX = "version="
_NUMBER_MARKER = "_NUMBER_"
RETAINED_VERSIONS = 10


@dataclass(frozen=True)
class ProgressStore:
    """Versioned checkpoint store that writes rows as JSON Lines to `<path>/version=<n>`.

    Saves are atomic: a new version is visible only once committed, so an interruption leaves either
    the old checkpoint or the new one. `initial` is used until the first save. Saves rotate through
    RETAINED_VERSIONS directories, each with a marker file whose name records the version number.
    """

    spark: SparkSession
    path: str
    schema: str
    initial: DataFrame | None = None

    def version(self) -> int:
        """Return the latest committed version number, or 0 before the first save."""
        return self._latest()[0]

    def read(self) -> DataFrame:
        """Read the latest committed checkpoint, falling back to `initial` or an empty DataFrame."""
        if version_dir := self._latest()[1]:
            return self.spark.read.schema(self.schema).json(
                version_dir, mode="FAILFAST"
            )
        return (
            empty_df(self.spark, self.schema) if self.initial is None else self.initial
        )

    def save(self, rows: DataFrame) -> None:
        """Commit `rows` as a new checkpoint version."""
        next_version = self.version() + 1
        version_dir = (
            f"{self.path}/{_VERSION_PREFIX}{(next_version - 1) % RETAINED_VERSIONS + 1}"
        )
        rows.write.mode("overwrite").option("timestampNTZFormat", ISO_FORMAT).json(
            version_dir
        )
        set_flag(self.spark, f"{version_dir}/{_NUMBER_MARKER}{next_version}")
        set_flag(self.spark, f"{version_dir}/_COMPLETE")

    def value(self) -> Any:
        """Return the value of a scalar checkpoint, or None if there is none yet."""
        row = self.read().first()
        return None if row is None else row[0]

    def save_value(self, value: Column) -> None:
        """Save a constant expression as a scalar checkpoint."""
        self.save(
            single_row_df(self.spark).select(value).toDF(*column_names(self.schema))
        )

    def _latest(self) -> tuple[int, str]:
        version_dirs = (
            f"{self.path}/{name}"
            for name in list_dir(self.spark, self.path)
            if name.startswith(_VERSION_PREFIX)
        )
        committed_dirs = (
            version_dir
            for version_dir in version_dirs
            if has_flag(self.spark, f"{version_dir}/_COMPLETE")
        )
        return max(
            (
                (self._number_of(version_dir), version_dir)
                for version_dir in committed_dirs
            ),
            default=(0, ""),
        )

    def _number_of(self, version_dir: str) -> int:
        version_numbers = (
            name.removeprefix(_NUMBER_MARKER)
            for name in list_dir(self.spark, version_dir)
            if name.startswith(_NUMBER_MARKER)
        )
        return int(next(version_numbers, version_dir.rpartition(_VERSION_PREFIX)[2]))


def sensor_mark_store(
    spark: SparkSession, path: str, initial_df: DataFrame | None = None
) -> ProgressStore:
    """Create a per-sensor checkpoint store of `sensor_id` and `body`, a JSON string that may be hand-edited."""
    return ProgressStore(spark, path, SCHEMAS["export_marks"], initial_df)


def read_mark_file(spark: SparkSession, path: str, sensor_id: int) -> DataFrame:
    """Read a single logger's JSON checkpoint file as a row of `sensor_id` and `body`."""
    text_df = spark.read.text(path, wholetext=True)
    return text_df.select(
        lit(sensor_id).cast("bigint").alias("sensor_id"), col("value").alias("body")
    )


def advance(
    store: ProgressStore, progress_df: DataFrame, field: str, value: Column
) -> None:
    """Upsert the checkpoint of each sensor in `progress_df`. All others are left unchanged, even if malformed."""
    updates_df = progress_df.select(
        "sensor_id", to_json(struct(value.alias(field))).alias("new_body")
    )
    joined_df = store.read().join(updates_df, "sensor_id", "full")
    store.save(
        joined_df.select("sensor_id", coalesce("new_body", "body").alias("body"))
    )


def parse_watermarks(export_marks_df: DataFrame) -> DataFrame:
    """Parse export checkpoints into `sensor_id` and `watermark`, which is null if the checkpoint is malformed."""
    timestamp_str = regexp_extract(
        _extract_json_string(EXPORT_FIELD), rf"\A{DATETIME_PATTERN}(?:\.\d+)?\z", 0
    )
    return export_marks_df.select(
        "sensor_id", timestamp_str.try_cast("timestamp_ntz").alias("watermark")
    )


def parse_last_keys(silver_marks_df: DataFrame) -> DataFrame:
    """Parse silver checkpoints into `sensor_id` and `last_key`, which is null if the checkpoint is malformed."""
    return silver_marks_df.select(
        "sensor_id", _extract_json_string(SILVER_FIELD).alias("last_key")
    )


def _extract_json_string(field: str) -> Column:
    """Extract `field` from `body`, returning null unless `body` is exactly one JSON object and the field is a string.

    `from_json` alone would ignore trailing text and coerce numbers to strings.
    """
    value = from_json("body", f"{field} variant", {"allowSingleQuotes": "false"})[field]
    is_single_json_value = json_array_length(concat(lit("["), "body", lit("]"))) == 1
    return when(
        is_single_json_value & (schema_of_variant(value) == "STRING"),
        value.cast("string"),
    )
