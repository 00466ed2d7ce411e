"""Data lake layout, end-to-end pipeline orchestration, and reads by local month."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from hygrolake.functions.times import (
    TICK,
    as_utc,
    timestamp_ntz_literal,
    local_date,
    to_local,
    with_month_partition_columns,
)
from hygrolake.plans import export, quality, silver
from hygrolake.plans.warehouse import Warehouse
from hygrolake.settings import LOCAL_ZONE
from hygrolake.sources import fleet_export
from hygrolake.sources.logger_stores import LoggerStores
from hygrolake.sources.marks import ProgressStore, sensor_mark_store
from hygrolake.sources.partitioned import PartitionedTable
from hygrolake.sources.tables import MEASURES, SCHEMAS


@dataclass(frozen=True)
class Lake:
    """Standard layout of all layers and watermarks under `root`. If `schema` is set, marts are tables in it."""

    spark: SparkSession
    root: str
    schema: str | None = None

    @property
    def bronze_path(self) -> str:
        """The directory of the fleet export."""
        return f"{self.root}/raw/readings"

    @property
    def quarantine_path(self) -> str:
        """The quarantine directory for malformed lines."""
        return f"{self.root}/quarantine/bad_lines"

    @property
    def silver(self) -> PartitionedTable:
        """The silver table of deduplicated readings."""
        return silver.silver_table(self.spark, f"{self.root}/silver/readings")

    def export_marks(self, initial: DataFrame | None = None) -> ProgressStore:
        """Return the store of per-sensor export watermarks."""
        return sensor_mark_store(self.spark, f"{self.root}/marks/export", initial)

    def silver_marks(self, initial: DataFrame | None = None) -> ProgressStore:
        """Return the store of per-logger silver merge watermarks."""
        return sensor_mark_store(self.spark, f"{self.root}/marks/silver", initial)

    def warehouse(self) -> Warehouse:
        """Return the warehouse models over the current silver data."""
        return Warehouse.at(self.silver.read(), f"{self.root}/marts", self.schema)

    def merge_export(self) -> None:
        """Merge new data from the fleet export into silver."""
        silver.merge_export(
            self.bronze_path, self.silver, f"{self.root}/marks/merged_export"
        )

    def merge(self, stores: LoggerStores, watermark_store: ProgressStore) -> None:
        """Merge new logger files and new fleet export data into silver."""
        silver.merge_new_files(
            stores, self.silver, watermark_store, self.quarantine_path
        )
        self.merge_export()

    def rebuild_silver(
        self,
        stores: LoggerStores,
        watermark_store: ProgressStore,
        sensor_id: int | None = None,
    ) -> None:
        """Rebuild silver from both bronze sources, for all sensors or for one. Other rows are preserved."""
        sensor_filter = (
            lit(True) if sensor_id is None else col("sensor_id") == sensor_id
        )
        exported = fleet_export.read(self.spark, self.bronze_path).where(sensor_filter)
        silver.build(
            stores.where(sensor_filter),
            self.silver,
            watermark_store,
            self.quarantine_path,
            exported,
        )

    def run(
        self, readings: DataFrame, now: datetime, overlap: timedelta = export.NO_OVERLAP
    ) -> quality.DataTestReport:
        """Export new readings, merge them into silver, rebuild the marts and test them.

        Every stage commits its progress after writing its data and is safe to retry, so a rerun
        recovers from a failure at any point.
        """
        export.export_readings(readings, self.bronze_path, self.export_marks(), overlap)
        self.merge_export()
        return quality.run_data_tests(self.warehouse().build(local_date(now)), now)


def archive_readings(readings: DataFrame, path: str) -> PartitionedTable:
    """Write all timestamped raw readings to `<path>/readings`, partitioned by UTC month and sorted by time."""
    schema = f"{SCHEMAS['readings']}, year string, month string"
    table = PartitionedTable(
        readings.sparkSession, f"{path}/readings", schema, sort_by=["read_at"]
    )
    table.overwrite(
        with_month_partition_columns(readings.where(isnotnull("read_at")), "read_at")
    )
    return table


def read_local_month(
    table: PartitionedTable, year: int, month: int, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Read one local calendar month, scanning only the UTC month partitions that overlap it."""
    start_utc = as_utc(datetime(year, month, 1, tzinfo=ZoneInfo(zone)))
    end_utc = (
        as_utc(datetime(year + month // 12, month % 12 + 1, 1, tzinfo=ZoneInfo(zone)))
        - TICK
    )
    partitions = {
        (f"{ts.year:04d}", f"{ts.month:02d}")
        for ts in (start_utc, datetime(year, month, 1), end_utc)
    }
    return (
        table.read(sorted(partitions))
        .where(
            col("read_at").between(
                timestamp_ntz_literal(start_utc), timestamp_ntz_literal(end_utc)
            )
        )
        .select(
            "sensor_id",
            "year",
            "month",
            "read_at",
            to_local("read_at", zone).alias("read_at_local"),
            *MEASURES,
        )
    )
