"""Loaders for the queries' input snapshot, a directory with a `<table>.parquet` for each input table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hygrolake.functions.times import local_date
from hygrolake.plans import marts, staging
from hygrolake.plans.warehouse import Warehouse
from hygrolake.sources.scratch import new_scratch_path
from hygrolake.sources.tables import read_table, stream_table

# Default reference time for queries, fixed so that results are reproducible.
NOW = datetime(2024, 11, 8, 12)


def table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from a Parquet file or directory."""
    return read_table(spark, f"{data_dir}/{table_name}.parquet", table_name)


def read_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream an input table. Streams need a directory or glob, not a file, so braces turn the path into a glob."""
    return stream_table(spark, f"{data_dir}/{{{table_name}.parquet}}", table_name)


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw readings."""
    return table(spark, data_dir, "readings")


def staged_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid readings with typed columns and local time."""
    return staging.stage_readings(readings(spark, data_dir))


def daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily summary without materializing it."""
    return marts.daily_summary(staged_readings(spark, data_dir))


def warehouse(
    spark: SparkSession, data_dir: str, *mart_names: str, now: datetime = NOW
) -> Warehouse:
    """Create a new warehouse and build the given marts."""
    return Warehouse(readings(spark, data_dir), new_scratch_path(spark, "marts")).build(
        local_date(now), mart_names
    )


def mart(
    spark: SparkSession, data_dir: str, mart_name: str, now: datetime = NOW
) -> DataFrame:
    """Build a single mart and read it back."""
    return warehouse(spark, data_dir, mart_name, now=now).model(mart_name)
