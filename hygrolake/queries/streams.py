"""Queries that start a streaming job in an empty directory and run it until it catches up with its input table.

Snapshot files are unordered, so the backlog is processed as a single micro-batch and each job
orders the rows itself. Use `sources.replay` to replay a table in multiple micro-batches.
"""

from pyspark.sql import DataFrame, SparkSession

from hygrolake.plans import lake_audits
from hygrolake.queries import snapshot
from hygrolake.sources.scratch import new_scratch_path
from hygrolake.streaming.alerts import ArrivalAlerts
from hygrolake.streaming.job import StreamJob
from hygrolake.streaming.lake import BronzeExport, ReadingRouter, SilverMerge
from hygrolake.streaming.logger import PollIngestion, Logger
from hygrolake.streaming.marts import CurrentConditions, DailySummary, SlidingHumidity
from hygrolake.streaming.silences import GapMonitor
from hygrolake.streaming.streaks import StreakTracker


def ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest sensor polls, writing each successful poll once as a reading and recording the failures."""
    return _run_stream_job(PollIngestion, spark, data_dir)


def logger_with_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the logger with alerting: ingest polls, check the 12-hour mean on each poll, and return the alerts."""
    return _run_stream_job(Logger, spark, data_dir)


def stream_humidity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate alerts on each insert using only the data available then, so late rows never revise a decision."""
    return _run_stream_job(ArrivalAlerts, spark, data_dir)


def stream_bronze_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every reading exactly once, however late it arrives, and summarize the month partitions."""
    return lake_audits.folder_contents(_run_stream_job(BronzeExport, spark, data_dir))


def stream_silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge logger files into silver on arrival, including late files that a merge by object key would miss."""
    return _run_stream_job(SilverMerge, spark, data_dir)


def stream_dedup_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route readings, classifying each as accepted, duplicate, late or invalid."""
    return _run_stream_job(ReadingRouter, spark, data_dir)


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily mart from the stream, applying late rows to past days."""
    return _run_stream_job(DailySummary, spark, data_dir)


def stream_sliding_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain mean humidity over 12-hour windows that slide hourly, flagged against the alert threshold."""
    return _run_stream_job(SlidingHumidity, spark, data_dir)


def stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each sensor's latest valid reading and running total for the dashboard's headline panels."""
    return _run_stream_job(CurrentConditions, spark, data_dir)


def stream_gap_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track gaps of more than two hours, including open gaps for sensors that never resumed reporting."""
    return _run_stream_job(GapMonitor, spark, data_dir)


def stream_humidity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track completed and ongoing high-humidity streaks from the poll stream."""
    return _run_stream_job(StreakTracker, spark, data_dir)


def _run_stream_job(
    job: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    return job(spark, new_scratch_path(spark, "stream")).catch_up(
        snapshot.read_stream(spark, data_dir, job.input_table)
    )
