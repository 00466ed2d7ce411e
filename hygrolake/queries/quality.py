"""Data quality queries: data tests, freshness, gaps, cadence and arrival delays."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hygrolake.plans import coverage, distributions, quality
from hygrolake.queries import snapshot
from hygrolake.queries.snapshot import NOW
from hygrolake.sources.scratch import new_scratch_path

# Maps each data quality check to a SQL predicate that selects the failing rows in its result.
FAILURE_CONDITIONS = {
    "warehouse_tests": "status <> 'pass'",
    "value_domain_checks": "failures > 0",
    "source_freshness": "status = 'error'",
    "recent_gaps": "true",
}


def warehouse_tests(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Build the models under test and count failures for all ten data tests (nulls, duplicate keys and gaps)."""
    warehouse = snapshot.warehouse(
        spark, data_dir, *(test.model for test in quality.DATA_TESTS), now=now
    )
    return quality.run_data_tests(warehouse, now).rows


def value_domain_checks(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Check the built models for values outside their documented ranges and for Fahrenheit/Celsius mismatches."""
    return quality.value_domain_checks(
        snapshot.warehouse(spark, data_dir, "hourly_profile", "extreme_days", now=now)
    )


def source_freshness(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Check the freshness of each sensor's raw data, reporting a warning after two hours and an error after six."""
    return quality.source_freshness(snapshot.readings(spark, data_dir), now)


def recent_gaps(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Run the downtime test and return its failures: gaps of more than two hours in the past week."""
    return quality.check_downtime(
        snapshot.staged_readings(spark, data_dir),
        now,
        new_scratch_path(spark, "downtime"),
    ).rows


def pooled_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fleet-wide outages: more than two hours without a valid reading from any sensor."""
    return coverage.fleet_outages(snapshot.staged_readings(spark, data_dir))


def reading_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the intervals between each sensor's readings, to validate the 30-minute cadence that the marts assume."""
    return coverage.reading_cadence(snapshot.staged_readings(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of unchanged values, a failure mode that the range, gap and freshness tests all miss."""
    return coverage.find_stuck_runs(snapshot.readings(spark, data_dir))


def poll_failure_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive failed polls and their end times, to distinguish failing loggers from transient errors."""
    return coverage.poll_failure_runs(snapshot.table(spark, data_dir, "sensor_polls"))


def arrival_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily arrival delay percentiles, for tuning export overlaps and late-data thresholds."""
    return distributions.arrival_delays(snapshot.readings(spark, data_dir))
