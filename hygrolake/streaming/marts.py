"""Marts updated incrementally from a stream of readings. Out-of-order and arbitrarily late rows are supported."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence

from hygrolake.functions.exact_mean import ExactMean
from hygrolake.functions.measures import finite_or_null
from hygrolake.functions.times import slot, slot_start, with_month_partition_columns
from hygrolake.operators.joins import hint_shuffle_join
from hygrolake.plans import marts, panels, staging
from hygrolake.plans.alerts import DEFAULT_RULE, AlertRule
from hygrolake.sources.partitioned import PartitionedTable
from hygrolake.sources.scratch import materialize
from hygrolake.sources.storage import column_names
from hygrolake.streaming.job import MicroBatchJob
from hygrolake.streaming.tables import upsert_totals

_HOUR = timedelta(hours=1)
_METADATA_SCHEMA = "last_batch bigint, year string, month string"
_WINDOW_SCHEMA = (
    "sensor_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, value_count bigint, "
    "avg_humidity double, is_breach boolean"
)
_CONDITIONS_SCHEMA = (
    "sensor_id bigint, read_at_utc timestamp_ntz, temperature_f decimal(5,2), humidity_percent decimal(5,2), "
    "total_readings bigint, shard int"
)


class DailySummary(MicroBatchJob):
    """Upserts the days affected by each batch into the daily mart."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = f"{marts.DAILY_TOTALS_SCHEMA}, {_METADATA_SCHEMA}"
        self.mart = PartitionedTable(
            spark, f"{path}/daily_summary", schema, bucket_by="dayofmonth(day)"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return staging.stage_readings(stream)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        def add_derived_columns(totals: DataFrame) -> DataFrame:
            return with_month_partition_columns(marts.with_means(totals), "day")

        upsert_totals(
            self.mart,
            marts.daily_totals(batch),
            batch_id,
            ["sensor_id", "day"],
            marts.merge_aggregates(),
            add_derived_columns,
        )

    def result(self) -> DataFrame:
        return self.mart.read().select(*marts.DAILY_COLUMNS)


class SlidingHumidity(MicroBatchJob):
    """Maintains the mean raw humidity over sliding alert windows that start on the hour.

    Readings are pre-aggregated by hour, so only the hourly totals are exploded into their twelve windows.
    """

    def __init__(self, spark: SparkSession, path: str, rule: AlertRule = DEFAULT_RULE):
        super().__init__(spark, path)
        self.rule = rule
        self.exact = ExactMean()
        sums_schema = ", ".join(f"{part} double" for part in self.exact.parts)
        schema = (
            f"{_WINDOW_SCHEMA}, first_hour bigint, {sums_schema}, {_METADATA_SCHEMA}"
        )
        self.windows = PartitionedTable(
            spark, f"{path}/windows", schema, bucket_by="dayofmonth(window_start)"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        values = stream.select(
            "sensor_id",
            slot("read_at", _HOUR).alias("hour"),
            finite_or_null("humidity_percent").alias("humidity"),
        )
        return values.dropna()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        sum_aggs = [F.sum(name).alias(name) for name in self.exact.columns]
        hourly_totals = (
            batch.withColumns(self.exact.amounts("humidity"))
            .groupBy("sensor_id", "hour")
            .agg(*sum_aggs)
        )
        window_start_hours = sequence(
            col("hour") - (self.rule.window_hours - 1), "hour"
        )
        # Repartition by sensor so windows aggregate without another shuffle. One row per hour limits skew.
        deltas = hourly_totals.repartition("sensor_id").withColumn(
            "first_hour", explode(window_start_hours)
        )
        upsert_totals(
            self.windows,
            deltas,
            batch_id,
            ["sensor_id", "first_hour"],
            sum_aggs,
            self._finish,
        )

    def result(self) -> DataFrame:
        return self.windows.read().select(*column_names(_WINDOW_SCHEMA))

    def _finish(self, totals: DataFrame) -> DataFrame:
        windows = totals.withColumns(
            {
                "window_start": slot_start("first_hour", _HOUR),
                "window_end": slot_start(
                    col("first_hour") + self.rule.window_hours, _HOUR
                ),
                "avg_humidity": self.exact.mean(),
            }
        )
        return with_month_partition_columns(self.rule.judged(windows), "window_start")


class CurrentConditions(MicroBatchJob):
    """Maintains the latest valid reading and a running reading count for each sensor.

    The state is pre-aggregated to one row per sensor, so it is kept in Spark's state store. The
    table has `shards` partitions, and this number must not change once the table exists.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str, shards: int = 8):
        super().__init__(spark, path)
        self.shards = shards
        self.table = PartitionedTable(
            spark, f"{path}/conditions", _CONDITIONS_SCHEMA, partition_by=["shard"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        latest = panels.latest_readings(staging.stage_readings(stream))
        return latest.withColumn("shard", pmod(F.hash("sensor_id"), lit(self.shards)))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        updates = materialize(batch)
        self.table.rewrite(
            updates,
            lambda existing: existing.join(
                hint_shuffle_join(updates), "sensor_id", "left_anti"
            ).unionByName(updates),
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("shard")
