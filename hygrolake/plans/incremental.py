"""Update the daily mart incrementally, without a full rebuild."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from hygrolake.functions.times import (
    timestamp_ntz_literal,
    with_month_partition_columns,
)
from hygrolake.operators.joins import hint_shuffle_join
from hygrolake.plans import marts, staging
from hygrolake.sources.marks import ProgressStore
from hygrolake.sources.partitioned import PartitionedTable
from hygrolake.sources.scratch import materialize

_SCHEMA = (
    f"{marts.DAILY_TOTALS_SCHEMA}, first_inserted_at timestamp_ntz, last_inserted_at timestamp_ntz, "
    "year string, month string"
)
_KEY = ["sensor_id", "day"]


class IncrementalDailyMart:
    """The daily mart at `<path>/daily_summary`, stored with the sums needed to update its means.

    Each load reads only the readings ingested since the previous load, regardless of event time, and
    rewrites only the affected day buckets.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = PartitionedTable(
            spark, f"{path}/daily_summary", _SCHEMA, bucket_by="dayofmonth(day)"
        )
        self.progress = ProgressStore(
            spark, f"{path}/progress", "loaded_through timestamp_ntz"
        )

    def load(self, readings: DataFrame, before: datetime = datetime.max) -> DataFrame:
        """Merge new readings into the mart and return it with this load's `merge_action` for every day.

        If rows are still being ingested, set `before` to a time up to which the source table is complete.
        """
        watermark = timestamp_ntz_literal(self.progress.value() or datetime.min)
        inserted_at = col("inserted_at")
        new_readings = staging.stage_readings(
            readings.where(
                (inserted_at > watermark)
                & (inserted_at < timestamp_ntz_literal(before))
            ),
            "inserted_at",
        )
        changes = materialize(_aggregate_daily_totals(new_readings))
        if new_watermark := changes.agg(F.max("last_inserted_at")).first()[0]:
            new_readings = new_readings.where(
                inserted_at <= timestamp_ntz_literal(new_watermark)
            )
            self.table.rewrite(
                with_month_partition_columns(changes, "day"),
                lambda existing: _merge_daily_totals(
                    existing, changes, new_readings, watermark
                ),
            )
            self.progress.save_value(timestamp_ntz_literal(new_watermark))
        action = (
            when(col("last_inserted_at") <= watermark, "kept")
            .when(col("first_inserted_at") > watermark, "inserted")
            .otherwise("updated")
        )
        return self.table.read().select(
            *marts.DAILY_COLUMNS, action.alias("merge_action")
        )


def _aggregate_daily_totals(staged: DataFrame) -> DataFrame:
    return marts.daily_totals(
        staged,
        F.min("inserted_at").alias("first_inserted_at"),
        F.max("inserted_at").alias("last_inserted_at"),
    )


def _merge_daily_totals(
    existing: DataFrame, changes: DataFrame, new_readings: DataFrame, watermark: Column
) -> DataFrame:
    """Merge `changes`, the daily totals of `new_readings`, into the existing totals.

    A load interrupted before saving its watermark leaves days that already include some of these
    readings. In that case the totals are recomputed without them to avoid double counting.
    """
    already_merged = existing.where(col("last_inserted_at") > watermark).select(
        *_KEY, col("last_inserted_at").alias("seen_to")
    )
    if not already_merged.isEmpty():
        joined = new_readings.select("*", staging.local_day()).join(
            hint_shuffle_join(already_merged), _KEY, "left"
        )
        changes = _aggregate_daily_totals(
            joined.where(isnull("seen_to") | (col("inserted_at") > col("seen_to")))
        )
    merged = (
        existing.unionByName(changes, allowMissingColumns=True)
        .groupBy(*_KEY)
        .agg(
            *marts.merge_aggregates(),
            F.min("first_inserted_at").alias("first_inserted_at"),
            F.max("last_inserted_at").alias("last_inserted_at"),
        )
    )
    return with_month_partition_columns(marts.with_means(merged), "day")
