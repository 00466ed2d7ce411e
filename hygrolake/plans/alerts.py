"""High-humidity alerts: compare a rolling mean to a threshold, with a cooldown between alerts.

The rule runs on raw readings. It uses every finite humidity value, unfiltered and unrounded, so
alerts still fire when a sensor's temperature measurement is faulty.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    format_string,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from hygrolake.functions.exact_mean import (
    DEFAULT_EXACT_MEAN,
    is_outlier,
    exact_mean_terms,
)
from hygrolake.functions.measures import finite_or_null
from hygrolake.functions.times import EPOCH, TICK, timestamp_ntz_literal
from hygrolake.operators.cooldown import apply_cooldown
from hygrolake.operators.joins import range_join
from hygrolake.operators.means import with_mean
from hygrolake.operators.runs import find_runs
from hygrolake.operators.series import BLOCK_COLUMN, Series
from hygrolake.operators.windows import trailing_sums
from hygrolake.sources.scratch import materialize

BACKTEST_THRESHOLDS = (50, 55, 60, 65, 75)

SUBJECT_TEMPLATE = "Sensor %d: high humidity"
MESSAGE_TEMPLATE = "Humidity averaged %.1f%% over the %d hours up to %.16s UTC, above the limit of %.1f%%. Look for damp."

_DAY = timedelta(days=1)


@dataclass(frozen=True)
class AlertRule:
    """Alert when mean humidity over the last `window_hours` exceeds `threshold`, at most once per cooldown."""

    threshold: float = 55.0
    window_hours: int = 12
    cooldown_hours: float = 24

    def __post_init__(self) -> None:
        if self.window_hours < 1 or self.cooldown_hours < 0:
            raise ValueError(
                "The window takes at least an hour, and the cooldown cannot be negative."
            )

    @property
    def window(self) -> timedelta:
        """Lookback window of the rolling mean. The lower bound is exclusive."""
        return timedelta(hours=self.window_hours)

    @property
    def cooldown(self) -> timedelta:
        """Minimum interval between two alerts for the same sensor."""
        return timedelta(hours=self.cooldown_hours)

    def judged(self, means: DataFrame) -> DataFrame:
        """Add `is_breach`: whether `avg_humidity` exceeds the threshold. False for an empty window."""
        return means.withColumn(
            "is_breach", coalesce(col("avg_humidity") > self.threshold, lit(False))
        )

    def described(self, alerts: DataFrame) -> DataFrame:
        """Add the threshold and window to alerts so they remain interpretable after the rule changes."""
        return alerts.withColumns(
            {
                "threshold": lit(float(self.threshold)),
                "window_hours": lit(self.window_hours),
            }
        )


DEFAULT_RULE = AlertRule()


def check_current_humidity(
    readings: DataFrame, now: datetime, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Evaluate the rule once for every sensor, ignoring the cooldown.

    The window has no upper bound, so future-dated readings caused by clock skew are included. Only
    `sensor_id` is read from rows before the window.
    """
    sums = (
        readings.where(col("read_at") > timestamp_ntz_literal(now - rule.window))
        .select("sensor_id", finite_or_null("humidity_percent").alias("humidity"))
        .unionByName(readings.select("sensor_id"), allowMissingColumns=True)
        .groupBy("sensor_id")
        .agg(
            *(
                F.sum(term).alias(name)
                for name, term in DEFAULT_EXACT_MEAN.amounts("humidity").items()
            )
        )
    )
    return rule.judged(
        sums.select(
            "sensor_id", "value_count", DEFAULT_EXACT_MEAN.mean().alias("avg_humidity")
        )
    )


def rolling_humidity(
    readings: DataFrame, rule: AlertRule = DEFAULT_RULE, key: str | None = "sensor_id"
) -> DataFrame:
    """Return the rolling mean humidity at each distinct timestamp per key. If `key` is None, pool all sensors."""
    means, _ = _trailing_means(readings, rule, key)
    return means.drop(BLOCK_COLUMN)


def find_breach_episodes(
    readings: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Return the periods in which a sensor's rolling mean stayed above the threshold, and when each cleared."""
    means, series = _trailing_means(readings, rule, "sensor_id")
    aggregates = {
        "breach_count": (F.sum, lit(1)),
        "peak_avg_humidity": (F.max, "avg_humidity"),
    }
    return find_runs(
        means,
        series,
        ["is_breach"],
        aggregates,
        keep=col("is_breach"),
        only=col("is_breach"),
    ).select(
        "sensor_id",
        col("run_start").alias("started_at"),
        col("run_end").alias("last_breach_at"),
        col("next_start").alias("cleared_at"),
        *aggregates,
    )


def breaches(readings: DataFrame, rule: AlertRule = DEFAULT_RULE) -> DataFrame:
    """Return `sensor_id`, `detected_at` and `avg_humidity` wherever the rolling mean exceeds the threshold."""
    means = rolling_humidity(readings, rule)
    return means.where("is_breach").select(
        "sensor_id", col("read_at").alias("detected_at"), "avg_humidity"
    )


def humidity_alerts(readings: DataFrame, rule: AlertRule = DEFAULT_RULE) -> DataFrame:
    """Return the alerts raised over the full history. Suppressed breaches do not extend the cooldown."""
    breach_rows = materialize(breaches(readings, rule))
    return rule.described(
        apply_cooldown(breach_rows, ["sensor_id"], "detected_at", rule.cooldown)
    )


def messages(alerts: DataFrame) -> DataFrame:
    """Format a subject and body for each alert, for delivery by email or chat."""
    timestamp = col("detected_at").cast("string")
    return alerts.select(
        "sensor_id",
        "detected_at",
        format_string(SUBJECT_TEMPLATE, "sensor_id").alias("subject"),
        format_string(
            MESSAGE_TEMPLATE, "avg_humidity", "window_hours", timestamp, "threshold"
        ).alias("body"),
    )


def delivery_attempts(
    readings: DataFrame, outages: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Return every alert delivery attempt with a `delivered` flag, given the email `outages`.

    A failed attempt does not start a cooldown, so it has no effect on later attempts. Deliveries are
    therefore the breaches outside outages with the cooldown applied, and failures are the breaches
    during outages that are not suppressed by a delivery's cooldown.
    """
    breach_rows = materialize(
        breaches(readings, rule).withColumnRenamed("detected_at", "attempted_at")
    )
    first_breach_at, last_breach_at = breach_rows.agg(
        F.min("attempted_at"), F.max("attempted_at")
    ).first()
    downtime = outages.select(
        greatest("started_at", timestamp_ntz_literal(first_breach_at or EPOCH)).alias(
            "down_from"
        ),
        least(
            col("ended_at") - TICK, timestamp_ntz_literal(last_breach_at or EPOCH)
        ).alias("down_to"),
    )
    deliverable, blocked = (
        range_join(
            breach_rows,
            downtime,
            [],
            "attempted_at",
            ("down_from", "down_to"),
            _DAY,
            how,
        )
        for how in ("left_anti", "left_semi")
    )
    delivered = materialize(
        apply_cooldown(deliverable, ["sensor_id"], "attempted_at", rule.cooldown)
    )
    sent_at = col("attempted_at")
    cooldowns = delivered.select(
        "sensor_id",
        sent_at.alias("quiet_from"),
        (sent_at + (rule.cooldown - TICK)).alias("quiet_to"),
    )
    failed = range_join(
        blocked,
        cooldowns,
        ["sensor_id"],
        "attempted_at",
        ("quiet_from", "quiet_to"),
        _DAY,
        "left_anti",
    )
    return delivered.withColumn("delivered", lit(True)).unionByName(
        failed.withColumn("delivered", lit(False))
    )


def backtest_thresholds(
    readings: DataFrame,
    thresholds: Sequence[int] = BACKTEST_THRESHOLDS,
    rule: AlertRule = DEFAULT_RULE,
) -> DataFrame:
    """Count breaches and alerts per sensor for each candidate threshold. Rolling means are computed only once."""
    keys = ["sensor_id", "threshold"]
    threshold_col = explode(lit(sorted(set(thresholds)))).alias("threshold")
    sensor_thresholds = (
        readings.select("sensor_id").distinct().select("sensor_id", threshold_col)
    )
    breach_rows = (
        materialize(breaches(readings, replace(rule, threshold=min(thresholds))))
        .select("*", threshold_col)
        .where(col("avg_humidity") > col("threshold"))
        .select(*keys, "detected_at")
    )
    return (
        sensor_thresholds.unionByName(
            breach_rows.select(*keys, lit(True).alias("is_breach")),
            allowMissingColumns=True,
        )
        .unionByName(
            apply_cooldown(breach_rows, keys, "detected_at", rule.cooldown),
            allowMissingColumns=True,
        )
        .groupBy(*keys)
        .agg(
            count("is_breach").alias("breach_count"),
            count("detected_at").alias("alert_count"),
            F.min("detected_at").alias("first_alert_at"),
            F.max("detected_at").alias("last_alert_at"),
        )
    )


def streak_coverage(
    streaks: DataFrame, alerts: DataFrame, lead_time: timedelta = DEFAULT_RULE.cooldown
) -> DataFrame:
    """Count the alerts during each streak, and flag whether one fired less than `lead_time` before it started.

    `streaks` is scanned several times and should be materialized.
    """
    start = col("streak_start")
    detected_at = col("detected_at")
    intervals = streaks.withColumn("watch_from", start - (lead_time - TICK))
    alert_times = alerts.select("sensor_id", "detected_at")
    matched = range_join(
        alert_times,
        intervals,
        ["sensor_id"],
        "detected_at",
        ("watch_from", "streak_end"),
        4 * _DAY,
    )
    return (
        matched.unionByName(intervals, allowMissingColumns=True)
        .groupBy(*streaks.columns)
        .agg(
            count_if(detected_at >= start).alias("alerts_during"),
            F.min(when(detected_at >= start, detected_at)).alias("first_alert_at"),
            (count_if(detected_at < start) > 0).alias("warned_before"),
        )
    )


def outliers_in_windows(readings: DataFrame, rule: AlertRule) -> DataFrame:
    """Return the readings with an outlier `humidity`, in the schema that `means.with_mean` expects."""
    columns = {
        "value": col("humidity"),
        "enters_at": col("read_at"),
        "leaves_at": col("read_at") + rule.window,
    }
    return readings.where(is_outlier("humidity")).withColumns(columns)


def _trailing_means(
    readings: DataFrame, rule: AlertRule, key: str | None
) -> tuple[DataFrame, Series]:
    timestamped = readings.where(isnotnull("read_at")).withColumn(
        "humidity", finite_or_null("humidity_percent")
    )
    row_count, max_abs = timestamped.agg(count("*"), F.max(F.abs("humidity"))).first()
    series = Series.of(timestamped, key, "read_at", [rule.window], row_count)
    mean_terms = timestamped.withColumns(exact_mean_terms("humidity"))
    sums = trailing_sums(
        mean_terms, series, DEFAULT_EXACT_MEAN.columns, {"window": rule.window}
    )
    sums = sums.withColumnsRenamed(
        {f"{name}_window": name for name in DEFAULT_EXACT_MEAN.columns}
    )
    means = with_mean(
        sums,
        timestamped,
        series,
        "avg_humidity",
        outliers_in_windows(timestamped, rule),
        max_abs or 0,
    )
    return (
        rule.judged(
            means.select(*series.block_keys, "read_at", "value_count", "avg_humidity")
        ),
        series,
    )
