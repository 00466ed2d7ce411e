"""Queries for staging, the marts and their fleet-wide counterparts."""

import uuid
from contextlib import nullcontext, suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, raise_error

from hygrolake.functions.times import timestamp_ntz_literal, local_date
from hygrolake.plans import distributions, marts, staging, streaks
from hygrolake.plans.incremental import IncrementalDailyMart
from hygrolake.plans.quality import validate_unique_key
from hygrolake.plans.warehouse import MARTS, STAGING, BuildError, Warehouse, model_sizes
from hygrolake.queries import snapshot
from hygrolake.queries.snapshot import NOW
from hygrolake.sources.publishing import Catalog
from hygrolake.sources.scratch import new_scratch_path
from hygrolake.sources.storage import single_row_df, overwrite_table

FIRST_LOAD_CUTOFF = datetime(2024, 11, 1)


def stg_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of valid, typed readings with local time, which all marts and panels read."""
    return snapshot.warehouse(spark, data_dir).model(STAGING)


def rejected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the readings that staging rejects, each with its reason, so that none is silently dropped."""
    return overwrite_table(
        staging.get_rejected_readings(snapshot.readings(spark, data_dir)),
        new_scratch_path(spark, "rejected_readings"),
    )


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of counts, extremes and means per sensor and local day, and validate its unique key."""
    return validate_unique_key(snapshot.mart(spark, data_dir, "daily_summary"), "day")


def daily_summary_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily mart in two batches, and report which days the second left unchanged, updated or inserted."""
    readings = snapshot.readings(spark, data_dir)
    mart = IncrementalDailyMart(spark, new_scratch_path(spark, "incremental"))
    mart.load(readings, before=FIRST_LOAD_CUTOFF)
    return mart.load(readings)


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of approximate quartiles per sensor and local month, for box plots, and validate its unique key."""
    return validate_unique_key(
        snapshot.mart(spark, data_dir, "monthly_summary"), "month"
    )


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of means per sensor, month of the year and local hour, showing the daily cycle across seasons."""
    return snapshot.mart(spark, data_dir, "hourly_profile")


def extreme_days(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Build the mart of each sensor's 15 coldest, hottest and most humid days of the past year."""
    return snapshot.mart(spark, data_dir, "extreme_days", now)


def humidity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of each sensor's 50 longest runs of humidity at or above 60 percent."""
    return snapshot.mart(spark, data_dir, "humidity_streaks").drop("rank")


def humidity_streaks_gap_aware(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all high-humidity streaks by elapsed time, for any sampling interval. A gap in the readings ends a streak."""
    return streaks.gap_aware_streaks(snapshot.staged_readings(spark, data_dir))


def warehouse_build(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Build the staging view and all marts in dependency order, and report their row, sensor and reading counts."""
    return snapshot.warehouse(spark, data_dir, *MARTS, now=now).inventory()


def warehouse_publish(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Publish the marts as catalog tables three times, and report the counts that a new session sees after each run.

    The first run loads only readings inserted before the cutoff. The second simulates a failure in
    every write, and must leave the published tables unchanged.
    """
    readings = snapshot.readings(spark, data_dir)
    path = new_scratch_path(spark, "marts")
    schema = f"marts_{uuid.uuid4().hex}"

    def publish_and_count(
        run_no: int, source: DataFrame, catalog_cls: type[Catalog]
    ) -> DataFrame:
        with suppress(BuildError) if catalog_cls is _FailingCatalog else nullcontext():
            Warehouse(source, path, catalog_cls(spark, schema, path)).build(
                local_date(now)
            )
        reader_session = spark.newSession()
        counts_path = f"{path}/found/run_no={run_no}"
        return overwrite_table(
            model_sizes(
                {name: reader_session.table(f"{schema}.{name}") for name in MARTS}
            ),
            counts_path,
        )

    columns = publish_and_count(
        1,
        readings.where(col("inserted_at") < timestamp_ntz_literal(FIRST_LOAD_CUTOFF)),
        Catalog,
    ).columns
    publish_and_count(2, readings, _FailingCatalog)
    publish_and_count(3, readings, Catalog)
    return spark.read.parquet(f"{path}/found").select(
        col("run_no").cast("int"), *columns
    )


class _FailingCatalog(Catalog):
    """A catalog whose writes fail in their last task, after the other tasks have written their files."""

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        failure = (
            raise_error(lit("The write was broken off as a drill."))
            .cast("bigint")
            .alias("sensor_id")
        )
        return super().publish(
            name,
            rows.unionByName(
                single_row_df(self.spark).select(failure), allowMissingColumns=True
            ),
        )


def fleet_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fleet-wide daily summary, with counts of reporting sensors and high-humidity sensors."""
    return marts.fleet_daily_summary(snapshot.staged_readings(spark, data_dir))


def fleet_extreme_days(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the fleet's 15 coldest, hottest and most humid sensor-days of the past year."""
    return marts.fleet_extreme_days(snapshot.daily(spark, data_dir), local_date(now))


def monthly_box_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts per sensor, local month and measure."""
    return distributions.monthly_box_plots(snapshot.staged_readings(spark, data_dir))


def fleet_quartiles_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet-wide temperature and humidity quartiles per month, per year and overall."""
    return distributions.fleet_quartiles(snapshot.staged_readings(spark, data_dir))
