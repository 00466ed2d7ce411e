"""Subcommand handlers. Each handler's docstring is used as its CLI help text.

Commands that validate data return whether the validation passed.
"""

from argparse import Namespace
from datetime import timedelta
from inspect import signature

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hygrolake import queries
from hygrolake.functions.times import local_date
from hygrolake.models.forecast import (
    held_out_date_range,
    forecast_humid_days,
    forecast_humidity,
    forecast_day,
)
from hygrolake.plans import compaction, quality, silver, staging
from hygrolake.plans.alerts import AlertRule, humidity_alerts, messages
from hygrolake.plans.dashboard import (
    DEFAULT_RANGE,
    write_labelled_charts,
    refresh_dashboard,
)
from hygrolake.plans.export import export_readings
from hygrolake.plans.incremental import IncrementalDailyMart
from hygrolake.plans.lake import Lake
from hygrolake.plans.warehouse import MARTS, Warehouse
from hygrolake.queries.quality import FAILURE_CONDITIONS
from hygrolake.sources.database import Database
from hygrolake.sources.files import exists
from hygrolake.sources.logger_stores import LoggerStores
from hygrolake.sources.marks import ProgressStore, read_mark_file, sensor_mark_store
from hygrolake.sources.publishing import replace_table
from hygrolake.sources.replay import replay as deliveries
from hygrolake.sources.storage import empty_df
from hygrolake.sources.tables import (
    ARRIVAL_TIME_COLUMNS,
    SCHEMAS,
    cast_to_readings_schema,
    from_single_logger,
    read_table,
    stream_table,
)
from hygrolake.streaming.alerts import ArrivalAlerts
from hygrolake.streaming.job import StreamJob
from hygrolake.streaming.lake import BronzeExport, ReadingRouter, SilverMerge
from hygrolake.streaming.logger import PollIngestion, Logger
from hygrolake.streaming.marts import CurrentConditions, DailySummary, SlidingHumidity
from hygrolake.streaming.silences import GapMonitor
from hygrolake.streaming.streaks import StreakTracker

# Spark configs with this prefix are passed to the JDBC connector, which keeps credentials off the command line.
JDBC_CONF_PREFIX = "spark.hygrolake.jdbc."

STREAM_JOBS = {
    "ingest": PollIngestion,
    "logger": Logger,
    "alerts": ArrivalAlerts,
    "export": BronzeExport,
    "merge": SilverMerge,
    "route": ReadingRouter,
    "daily": DailySummary,
    "sliding": SlidingHumidity,
    "current": CurrentConditions,
    "silences": GapMonitor,
    "streaks": StreakTracker,
}


def run(spark: SparkSession, options: Namespace) -> bool:
    """Export to bronze, merge into silver, rebuild the marts and test them."""
    lake = Lake(spark, options.lake, options.schema)
    return lake.run(_load_readings(spark, options), options.now, options.overlap).passed


def export(spark: SparkSession, options: Namespace) -> None:
    """Append the readings beyond each sensor's watermark to bronze, then advance the watermarks."""
    lake = Lake(spark, options.lake)
    export_readings(
        _load_readings(spark, options),
        lake.bronze_path,
        _resolve_watermarks(lake.export_marks(), options),
        options.overlap,
    )


def merge(spark: SparkSession, options: Namespace) -> None:
    """Merge new bronze files into silver, from the logger files if given, otherwise from the lake's export."""
    lake = Lake(spark, options.lake)
    stores = _build_logger_stores(spark, options)
    watermarks = _resolve_watermarks(lake.silver_marks(), options)
    if options.full:
        lake.rebuild_silver(stores, watermarks, options.sensor_id)
    elif options.bronze_folder or options.bronze_table:
        if watermarks.initial is not None and not watermarks.version():
            silver.bootstrap_from_marks(
                stores, lake.silver, watermarks, lake.quarantine_path
            )
        silver.merge_new_files(stores, lake.silver, watermarks, lake.quarantine_path)
    else:
        lake.merge_export()


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the valid lines of the logger files into new stores, with one file per sensor and month."""
    compaction.compact(
        _build_logger_stores(spark, options),
        f"{options.output}/stores",
        f"{options.output}/quarantine",
    )


def compact_silver(spark: SparkSession, options: Namespace) -> None:
    """Compact the small files left in silver by appends. No other job may write to silver concurrently."""
    Lake(spark, options.lake).silver.compact()


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill missing readings into silver; existing rows take precedence."""
    silver.backfill(_load_readings(spark, options), Lake(spark, options.lake).silver)


def build(spark: SparkSession, options: Namespace) -> None:
    """Rebuild all marts, or the selected marts and their upstream dependencies."""
    _build_warehouse(spark, options).build(
        local_date(options.now), options.only or MARTS
    )


def update_daily(spark: SparkSession, options: Namespace) -> None:
    """Merge the readings that arrived since the last run and before --now into an incremental daily mart."""
    IncrementalDailyMart(spark, options.output).load(
        _load_readings(spark, options), before=options.now
    )


def test(spark: SparkSession, options: Namespace) -> bool:
    """Run the data tests on staging and the stored marts."""
    result = quality.run_data_tests(_build_warehouse(spark, options), options.now)
    result.rows.show(truncate=False)
    return result.passed


def freshness(spark: SparkSession, options: Namespace) -> bool:
    """Write each sensor's freshness status, and fail if any exceeds the error threshold."""
    freshness_df = quality.source_freshness(
        _load_readings(spark, options),
        options.now,
        options.warn_after,
        options.error_after,
    )
    return (
        replace_table(freshness_df, f"{options.output}/freshness")
        .where(col("status") == "error")
        .isEmpty()
    )


def dashboard(spark: SparkSession, options: Namespace) -> None:
    """Write the data for all 13 panels for every sensor, from staging and the stored marts."""
    refresh_dashboard(
        _build_warehouse(spark, options),
        options.now,
        options.output,
        options.range_from,
        options.range_to,
    ).show()


def charts(spark: SparkSession, options: Namespace) -> None:
    """Write the four time series charts for every sensor, with their display labels as column names."""
    range_to = options.range_to or options.now
    range_from = options.range_from or range_to - DEFAULT_RANGE
    write_labelled_charts(
        _build_warehouse(spark, options), range_from, range_to, options.output
    )


def alerts(spark: SparkSession, options: Namespace) -> None:
    """Evaluate the humidity alert rule over the full history, and write the alerts and their messages."""
    alerts_df = replace_table(
        humidity_alerts(_load_readings(spark, options), _build_alert_rule(options)),
        f"{options.output}/alerts",
    )
    replace_table(messages(alerts_df), f"{options.output}/messages")


def forecast(spark: SparkSession, options: Namespace) -> None:
    """Train, evaluate and save both humidity models, and write their predictions for today."""
    staged_df = staging.stage_readings(_load_readings(spark, options))
    today = local_date(options.now)
    mean_forecast = forecast_humidity(
        staged_df, held_out_date_range(today), f"{options.output}/mean_humidity"
    )
    risk_forecast = forecast_humid_days(
        staged_df, held_out_date_range(today), f"{options.output}/humid_day"
    )
    replace_table(
        forecast_day(staged_df, today, mean_forecast.model, risk_forecast.model),
        f"{options.output}/outlook",
    )


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on a folder of Parquet files, resuming where it last stopped."""
    job = _build_stream_job(spark, options)
    stream_df = stream_table(
        spark, options.input, job.input_table, options.files_per_batch
    )
    if options.every:
        job.start(stream_df, options.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up(stream_df)


def replay(spark: SparkSession, options: Namespace) -> None:
    """Replay a stored table through a streaming job in arrival order, with one batch per cutoff time."""
    job = _build_stream_job(spark, options)
    feed_path = f"{options.output}/feed"
    if exists(spark, feed_path):
        raise FileExistsError(
            f"{options.output} holds an earlier replay. Name a new folder."
        )
    history_df = read_table(spark, options.input, job.input_table)
    for stream_df in deliveries(
        history_df, ARRIVAL_TIME_COLUMNS[job.input_table], options.cuts, feed_path
    ):
        job.catch_up(stream_df)


def sql(spark: SparkSession, options: Namespace) -> None:
    """Run a Spark SQL statement against the staging view and the stored marts, and write the result."""
    _build_warehouse(spark, options).create_views()
    replace_table(spark.sql(options.statement), f"{options.output}/sql_result").show(
        truncate=False
    )


def report(spark: SparkSession, options: Namespace) -> bool:
    """Run a named query on a folder of input tables and write the result. Data quality queries can fail the command."""
    query = queries.catalog()[options.query]
    kwargs = {"now": options.now} if "now" in signature(query).parameters else {}
    result_df = replace_table(
        query(spark, options.data, **kwargs), f"{options.output}/{options.query}"
    )
    result_df.show(truncate=False)
    return result_df.where(FAILURE_CONDITIONS.get(options.query, "false")).isEmpty()


def _build_logger_stores(spark: SparkSession, options: Namespace) -> LoggerStores:
    """Build logger stores from the bronze folder or table, or empty stores if neither is given."""
    if options.bronze_folder:
        return LoggerStores.from_folder(spark, options.bronze_folder, options.sensor_id)
    if options.bronze_table:
        return LoggerStores.from_table(
            read_table(spark, options.bronze_table, "bronze_files")
        )
    return LoggerStores.from_table(empty_df(spark, SCHEMAS["bronze_files"]))


def _build_stream_job(spark: SparkSession, options: Namespace) -> StreamJob:
    job_class = STREAM_JOBS[options.job]
    kwargs = (
        {"rule": _build_alert_rule(options)}
        if "rule" in signature(job_class).parameters
        else {}
    )
    return job_class(spark, options.output, **kwargs)


def _load_readings(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load readings from a Parquet path, a catalog table or a JDBC source."""
    source = options.source
    is_fleet = options.sensor_id is None
    if source.startswith("jdbc:"):
        conf_items = spark.conf.getAll.items()
        jdbc_properties = {
            name.removeprefix(JDBC_CONF_PREFIX): value
            for name, value in conf_items
            if name.startswith(JDBC_CONF_PREFIX)
        }
        database = Database(
            source,
            options.db_table,
            "read_at" if is_fleet else "timestamp",
            properties=jdbc_properties,
        )
        df = database.read(
            spark, options.now - timedelta(days=options.db_days), options.now
        )
    elif source.startswith("table:"):
        df = spark.table(source.removeprefix("table:"))
    else:
        df = (
            read_table(spark, source, "readings")
            if is_fleet
            else spark.read.parquet(source)
        )
    return (
        cast_to_readings_schema(df)
        if is_fleet
        else from_single_logger(df, options.sensor_id)
    )


def _build_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse.at(_load_readings(spark, options), options.marts, options.schema)


def _resolve_watermarks(
    default_store: ProgressStore, options: Namespace
) -> ProgressStore:
    initial_watermarks = None
    if options.initial_marks and options.sensor_id is None:
        initial_watermarks = read_table(
            default_store.spark, options.initial_marks, "export_marks"
        )
    elif options.initial_marks:
        initial_watermarks = read_mark_file(
            default_store.spark, options.initial_marks, options.sensor_id
        )
    return sensor_mark_store(
        default_store.spark, options.marks or default_store.path, initial_watermarks
    )


def _build_alert_rule(options: Namespace) -> AlertRule:
    return AlertRule(options.threshold, options.window_hours, options.cooldown_hours)
