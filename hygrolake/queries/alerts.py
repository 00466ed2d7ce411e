"""Humidity alert queries: point-in-time checks, historical replays and backtests."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hygrolake.plans import alerts, streaks
from hygrolake.plans.alerts import DEFAULT_RULE, AlertRule
from hygrolake.queries import snapshot
from hygrolake.queries.snapshot import NOW
from hygrolake.runtime import run_concurrently
from hygrolake.sources.scratch import materialize, new_scratch_path
from hygrolake.sources.storage import overwrite_table


def humidity_check_now(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Check each sensor's mean humidity over the last 12 hours against the threshold."""
    return alerts.check_current_humidity(snapshot.readings(spark, data_dir), now)


def rolling_humidity_12h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 12-hour mean humidity that the alert monitors, per sensor and timestamp."""
    return alerts.rolling_humidity(snapshot.readings(spark, data_dir))


def pooled_rolling_humidity_12h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 12-hour mean humidity across all sensors, at each distinct timestamp."""
    return alerts.rolling_humidity(snapshot.readings(spark, data_dir), key=None)


def humidity_breach_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a sensor's 12-hour mean stayed above the threshold, and when each cleared."""
    return alerts.find_breach_episodes(snapshot.readings(spark, data_dir))


def humidity_alerts(
    spark: SparkSession, data_dir: str, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Replay `rule` over all history and store the alerts. Default: a 12-hour mean above 55, with a 24-hour cooldown."""
    return overwrite_table(
        alerts.humidity_alerts(snapshot.readings(spark, data_dir), rule),
        new_scratch_path(spark, "alerts"),
    )


def alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the message subject and body for each alert."""
    return alerts.messages(alerts.humidity_alerts(snapshot.readings(spark, data_dir)))


def alerts_with_mail_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every alert delivery attempt, given the mail outages. Only a successful delivery starts the cooldown."""
    outages = snapshot.table(spark, data_dir, "mail_outages")
    return alerts.delivery_attempts(snapshot.readings(spark, data_dir), outages)


def alert_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report breaches and alerts per sensor under each of five thresholds, for tuning the rule."""
    return alerts.backtest_thresholds(snapshot.readings(spark, data_dir))


def streak_alert_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether an alert fired before or during each high-humidity streak, to show what the rule misses."""
    streaks_df, alerts_df = run_concurrently(
        spark,
        lambda: materialize(
            streaks.all_streaks(snapshot.staged_readings(spark, data_dir))
        ),
        lambda: alerts.humidity_alerts(snapshot.readings(spark, data_dir)),
    )
    return alerts.streak_coverage(streaks_df, alerts_df)
