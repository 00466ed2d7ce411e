"""Streaming ingestion into the lake. Progress is tracked by stream offsets, so late rows and files are never missed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from hygrolake.functions.times import interval_between, with_month_partition_columns
from hygrolake.operators.ranking import first_per_key
from hygrolake.plans import silver, staging
from hygrolake.plans.lake import Lake
from hygrolake.runtime import run_concurrently
from hygrolake.sources import fleet_export
from hygrolake.sources.logger_stores import (
    BAD_LINE_SCHEMA,
    LoggerStores,
    parse_good_and_bad_lines,
)
from hygrolake.sources.partitioned import MONTH_PARTITION_COLUMNS, PartitionedTable
from hygrolake.sources.tables import MEASURES, SCHEMAS
from hygrolake.streaming.job import MicroBatchJob, StreamJob
from hygrolake.streaming.tables import BatchLog

MAX_DELAY = timedelta(hours=6)
LATE = "late"


class BronzeExport(StreamJob):
    """Writes every reading to the fleet export exactly once, and quarantines those with a null `read_at`.

    Spark's file sink tracks committed files in a metadata log, and readers see only those files. The
    job therefore rejects a directory that already contains a batch export.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.bronze_path = Lake(spark, path).bronze_path
        self.untimed_path = f"{path}/quarantine/untimed_readings"

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        fleet_export.validate_writer_type(self.spark, self.bronze_path, is_stream=True)
        export_writer = fleet_export.prepare_for_export(
            stream_df.where(isnotnull("read_at"))
        ).writeStream.partitionBy(*MONTH_PARTITION_COLUMNS)
        quarantine_writer = stream_df.where(isnull("read_at")).writeStream
        return {
            "export": export_writer.format("csv").options(
                path=self.bronze_path, **fleet_export.CSV_OPTIONS
            ),
            "quarantine": quarantine_writer.format("parquet").options(
                path=self.untimed_path
            ),
        }

    def result(self) -> DataFrame:
        return fleet_export.read(self.spark, self.bronze_path)


class SilverMerge(MicroBatchJob):
    """Upserts logger files into silver in any order. Each row stores its source key, so one with a lower key can replace it."""

    input_table = "bronze_files"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        lake = Lake(spark, path)
        self.silver = lake.silver
        self.bad_lines = BatchLog(spark, lake.quarantine_path, BAD_LINE_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        stores = LoggerStores.from_table(batch_df)
        valid_df, invalid_df = parse_good_and_bad_lines(stores.files)
        run_concurrently(
            self.spark,
            lambda: silver.upsert_lines(valid_df, self.silver),
            lambda: self.bad_lines.append(invalid_df, batch_id),
        )

    def result(self) -> DataFrame:
        return self.silver.read().drop("origin")


class ReadingRouter(MicroBatchJob):
    """Routes readings to `accepted` or `set_aside` (late or invalid), accounting for every input row.

    A valid reading is late if it took longer than `max_delay` to arrive. On-time readings are
    deduplicated by sensor and timestamp: the first is accepted and the duplicates are only counted.
    """

    _KEY = ("read_at", "sensor_id")

    def __init__(
        self, spark: SparkSession, path: str, max_delay: timedelta = MAX_DELAY
    ):
        super().__init__(spark, path)
        self.max_delay = max_delay
        readings_schema = SCHEMAS["readings"]
        self.accepted = PartitionedTable(
            spark,
            f"{path}/accepted",
            f"{readings_schema}, year string, month string",
            sort_by=self._KEY,
        )
        self.set_aside = BatchLog(
            spark, f"{path}/set_aside", f"{readings_schema}, reason string"
        )
        self.tallies = BatchLog(
            spark, f"{path}/tallies", "sensor_id bigint, timely_rows bigint"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        late_reason = when(
            interval_between("read_at", "inserted_at") > self.max_delay, LATE
        )
        classified_df = batch_df.withColumn(
            "reason", coalesce(staging.rejection_reason(), late_reason)
        )
        on_time_df = classified_df.where(isnull("reason")).drop("reason")
        deduped_df = with_month_partition_columns(
            first_per_key(on_time_df, self._KEY, ["inserted_at", *MEASURES]), "read_at"
        )
        counts_df = on_time_df.groupBy("sensor_id").agg(count("*").alias("timely_rows"))
        run_concurrently(
            self.spark,
            lambda: self.accepted.insert_missing(
                with_month_partition_columns(on_time_df, "read_at"),
                deduped_df,
                self._KEY,
            ),
            lambda: self.set_aside.append(
                classified_df.where(isnotnull("reason")), batch_id
            ),
            lambda: self.tallies.append(counts_df, batch_id),
        )

    def result(self) -> DataFrame:
        """Return the accepted, duplicate, late and invalid row counts per sensor, computed from the stored tables."""
        accepted_df = self.accepted.read().select("sensor_id", lit(1).alias("accepted"))
        reason = col("reason")
        return (
            self.tallies.read()
            .unionByName(accepted_df, allowMissingColumns=True)
            .unionByName(
                self.set_aside.read().select("sensor_id", "reason"),
                allowMissingColumns=True,
            )
            .groupBy("sensor_id")
            .agg(
                count("accepted").alias("accepted_rows"),
                (zeroifnull(F.sum("timely_rows")) - count("accepted")).alias(
                    "duplicate_rows"
                ),
                count_if(reason == LATE).alias("late_rows"),
                count_if(reason != LATE).alias("invalid_rows"),
            )
        )
