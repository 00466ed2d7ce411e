"""Raise humidity alerts as readings arrive."""

from datetime import datetime, timedelta
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnull, least, lit, when

from hygrolake.functions.columns import alias_columns
from hygrolake.functions.exact_mean import (
    DEFAULT_EXACT_MEAN,
    is_outlier,
    exact_mean_terms,
)
from hygrolake.functions.measures import finite_or_null
from hygrolake.functions.times import TICK, timestamp_ntz_literal, is_within
from hygrolake.operators.cooldown import apply_cooldown
from hygrolake.operators.joins import hint_join_by_size, lookup_join
from hygrolake.operators.means import with_mean
from hygrolake.operators.ranking import first_per_key
from hygrolake.operators.series import Series
from hygrolake.operators.windows import running_sums
from hygrolake.plans.alerts import DEFAULT_RULE, AlertRule
from hygrolake.runtime import run_concurrently
from hygrolake.sources.scratch import materialize
from hygrolake.sources.storage import column_names, empty_df, overwrite_table
from hygrolake.streaming.job import MicroBatchJob
from hygrolake.streaming.tables import BatchLog, BatchState

_VALUES_SCHEMA = "sensor_id bigint, expires_at timestamp_ntz, humidity double"
# A value timestamped further ahead than this would block reuse of its batch's directory for too long.
_MAX_CLOCK_SKEW = timedelta(hours=1)


class AlertLog:
    """The `alerts` table, plus each sensor's latest alert as state for applying the cooldown across batches.

    The next batch may contain more rows with this batch's last timestamp and change the mean at that time.
    An alert at that timestamp is therefore stored as open, and finalized once time advances past it.
    """

    def __init__(
        self, spark: SparkSession, path: str, rule: AlertRule, extra_columns_ddl: str
    ):
        schema = f"sensor_id bigint, detected_at timestamp_ntz, avg_humidity double, {extra_columns_ddl}"
        self.spark = spark
        self.rule = rule
        self.table = BatchLog(spark, f"{path}/alerts", schema)
        self.latest = BatchState(
            spark, f"{path}/state/latest_alerts", f"{schema}, is_final boolean"
        )

    def read(self) -> DataFrame:
        """Return all alerts raised so far."""
        return self.table.read()

    def skip(self, batch_id: int) -> None:
        """Compact the log and carry the state forward for a batch with no rule checks."""
        self.table.compact(batch_id)
        self.latest.hand_on(batch_id)

    def record(
        self,
        breaches_df: DataFrame,
        checks_df: DataFrame,
        batch_end: datetime,
        batch_id: int,
    ) -> None:
        """Record alerts for breaches outside the cooldown. `checks_df` has every `sensor_id` and `detected_at` in the batch."""
        detected_at = col("detected_at")
        is_final = col("is_final")
        join_keys = ["sensor_id", "detected_at"]
        state_df = self.latest.before(batch_id)
        previous_open_df = state_df.where(~is_final)
        open_count = previous_open_df.count()
        rechecked_df = (
            checks_df.join(
                hint_join_by_size(previous_open_df, open_count), join_keys, "left_semi"
            )
            .select(*join_keys)
            .distinct()
        )
        # Each sensor's latest final alert sorts first among its candidates, so it starts the cooldown.
        last_alerted_df = state_df.where(is_final).select(
            "sensor_id", detected_at.alias("alerted_at")
        )
        candidates_df = materialize(
            lookup_join(materialize(breaches_df), last_alerted_df, "sensor_id")
            .where(isnull("alerted_at") | (detected_at > col("alerted_at")))
            .drop("alerted_at")
            .withColumn("is_final", lit(False))
            .unionByName(state_df.where(is_final))
            .unionByName(
                previous_open_df.join(
                    hint_join_by_size(rechecked_df, open_count), join_keys, "left_anti"
                )
            )
        )
        alerts_df = materialize(
            apply_cooldown(
                candidates_df, ["sensor_id"], "detected_at", self.rule.cooldown
            )
        )
        should_finalize = ~is_final & (detected_at < timestamp_ntz_literal(batch_end))
        updated_df = alerts_df.withColumn("is_final", is_final | should_finalize)
        latest_final_df = first_per_key(
            updated_df.where(is_final), ["sensor_id"], [detected_at.desc()]
        )
        open_df = updated_df.where(~is_final)
        run_concurrently(
            self.spark,
            lambda: self.table.append(alerts_df.where(should_finalize), batch_id),
            lambda: self.table.replace_open(open_df),
            lambda: self.latest.save(latest_final_df.union(open_df), batch_id),
        )


class WindowSums:
    """Exact sliding-window sums per sensor, updated incrementally as values enter and leave the window."""

    def __init__(self, spark: SparkSession, path: str, rule: AlertRule):
        parts_ddl = ", ".join(f"{part} double" for part in DEFAULT_EXACT_MEAN.parts)
        self.rule = rule
        self.state = BatchState(
            spark,
            f"{path}/state/window_sums",
            f"sensor_id bigint, value_count bigint, {parts_ddl}",
        )

    @staticmethod
    def changes(
        values_df: DataFrame,
        timestamp: Column,
        sign: int,
        is_check: Column | bool = False,
    ) -> DataFrame:
        """Return deltas for `humidity` values entering (+1) or leaving (-1) the window. `is_check` marks rule checks."""
        deltas = {
            name: term * sign for name, term in exact_mean_terms("humidity").items()
        }
        return values_df.select(
            "sensor_id",
            *alias_columns(
                {
                    "detected_at": timestamp,
                    "checks": lit(is_check).cast("int"),
                    **deltas,
                }
            ),
        )

    def carried(self, batch_id: int, watermark: datetime) -> DataFrame:
        """Return the sums saved by the previous batch as deltas at `watermark`."""
        return self.state.before(batch_id).withColumns(
            {"detected_at": timestamp_ntz_literal(watermark), "checks": lit(0)}
        )

    def save(self, deltas_df: DataFrame, watermark: datetime, batch_id: int) -> None:
        """Sum each sensor's deltas up to and including `watermark` and save the totals as state."""
        sum_exprs = (F.sum(name).alias(name) for name in DEFAULT_EXACT_MEAN.columns)
        totals_df = (
            deltas_df.where(col("detected_at") <= timestamp_ntz_literal(watermark))
            .groupBy("sensor_id")
            .agg(*sum_exprs)
        )
        self.state.save(totals_df.where(col("value_count") > 0), batch_id)

    def breaches(
        self, deltas_df: DataFrame, outliers_df: DataFrame, max_abs_value: float
    ) -> DataFrame:
        """Return the checks where the mean breaches the threshold. See `means.with_mean` for the format of `outliers_df`."""
        series = Series.of(deltas_df, "sensor_id", "detected_at")
        sums_df = running_sums(
            deltas_df, series, DEFAULT_EXACT_MEAN.columns, per_instant=["checks"]
        ).where(col("checks") > 0)
        evaluated_df = self.rule.judged(
            with_mean(
                sums_df, deltas_df, series, "avg_humidity", outliers_df, max_abs_value
            )
        )
        return evaluated_df.where("is_breach").select(
            "sensor_id", "detected_at", "avg_humidity", "value_count"
        )


class ExpiryQueue:
    """The unexpired window values and the watermark (`clock`) at the start of batch `batch_id`.

    Each batch writes its values once, sorted by expiry time, to a directory whose previous values
    have all expired. An index with one row per active directory determines which ones to read.
    """

    def __init__(self, spark: SparkSession, path: str, batch_id: int):
        schema = (
            "clock timestamp_ntz, folder int, first timestamp_ntz, last timestamp_ntz"
        )
        self.spark = spark
        self.path = f"{path}/state/expiries"
        self.batch_id = batch_id
        self.index = BatchState(spark, f"{path}/state/expiry_index", schema)
        entries = self.index.before(batch_id).collect()
        self.clock = entries[0].clock if entries else datetime.min
        self.in_use = [
            entry for entry in entries if entry.last and entry.last > self.clock
        ]

    def due(self, new_watermark: datetime) -> DataFrame:
        """Return the values that expire after the current watermark and no later than `new_watermark`."""
        paths = [
            f"{self.path}/{entry.folder}"
            for entry in self.in_use
            if entry.first <= new_watermark
        ]
        values_df = (
            self.spark.read.schema(_VALUES_SCHEMA).parquet(*paths)
            if paths
            else empty_df(self.spark, _VALUES_SCHEMA)
        )
        return values_df.where(is_within("expires_at", self.clock, new_watermark))

    def advance(self, new_watermark: datetime, values_df: DataFrame) -> None:
        """Advance the watermark and enqueue values that expire after it. Must be called for every batch."""
        used_dir_ids = {entry.folder for entry in self.in_use}
        dir_id = next(
            candidate for candidate in count() if candidate not in used_dir_ids
        )
        sorted_df = values_df.select(
            *column_names(_VALUES_SCHEMA)
        ).sortWithinPartitions("expires_at")
        min_expiry, max_expiry = (
            overwrite_table(sorted_df, f"{self.path}/{dir_id}")
            .agg(F.min("expires_at"), F.max("expires_at"))
            .first()
        )
        entries = [
            *((new_watermark, *entry[1:]) for entry in self.in_use),
            (new_watermark, dir_id, min_expiry, max_expiry),
        ]
        arrow_table = pa.table(list(zip(*entries)), column_names(self.index.schema))
        self.index.save(
            self.spark.createDataFrame(arrow_table, self.index.schema).coalesce(1),
            self.batch_id,
        )


class ArrivalAlerts(MicroBatchJob):
    """Evaluates the alert rule for each inserted reading, using only the data available at that time.

    Rows are expected in `inserted_at` order. Late rows are clamped to the watermark so that earlier
    results do not change. Each value is processed on arrival and on expiry. Only outliers and values
    with excessive clock skew, both of which are rare, are carried forward from batch to batch.
    """

    def __init__(self, spark: SparkSession, path: str, rule: AlertRule = DEFAULT_RULE):
        super().__init__(spark, path)
        self.rule = rule
        self.alerts = AlertLog(spark, path, rule, "value_count bigint")
        self.sums = WindowSums(spark, path, rule)
        self.rare = BatchState(spark, f"{path}/state/rare_values", _VALUES_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        expires_at = col("read_at") + self.rule.window
        return stream_df.select(
            "sensor_id",
            "inserted_at",
            expires_at.alias("expires_at"),
            finite_or_null("humidity_percent").alias("humidity"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        inserted_at = col("inserted_at")
        expires_at = col("expires_at")
        humidity = col("humidity")
        expiry_queue = ExpiryQueue(self.spark, self.path, batch_id)
        carryover_df = self.rare.before(batch_id)
        incoming_df = batch_df.withColumn(
            "inserted_at",
            greatest(inserted_at, timestamp_ntz_literal(expiry_queue.clock)),
        )
        incoming_df = incoming_df.withColumn(
            "humidity", when(expires_at > inserted_at, humidity)
        )
        combined_df = incoming_df.unionByName(carryover_df, allowMissingColumns=True)
        batch_start, batch_end, max_abs_value = combined_df.agg(
            F.min(inserted_at), F.max(inserted_at), F.max(F.abs(humidity))
        ).first()
        batch_start, batch_end, values_df = (
            batch_start or expiry_queue.clock,
            batch_end or expiry_queue.clock,
            combined_df.where(humidity.isNotNull()),
        )

        expired_df = (
            values_df.where(expires_at <= timestamp_ntz_literal(batch_end))
            .drop("inserted_at")
            .unionByName(expiry_queue.due(batch_end))
        )
        deltas_df = (
            self.sums.carried(batch_id, expiry_queue.clock)
            .unionByName(self.sums.changes(incoming_df, inserted_at, 1, is_check=True))
            .unionByName(self.sums.changes(expired_df, expires_at, -1))
        )
        outliers_df = values_df.where(
            is_outlier(humidity) & (expires_at > timestamp_ntz_literal(batch_start))
        ).select(
            "sensor_id",
            humidity.alias("value"),
            coalesce(inserted_at, timestamp_ntz_literal(batch_start)).alias(
                "enters_at"
            ),
            least(expires_at, timestamp_ntz_literal(batch_end + TICK)).alias(
                "leaves_at"
            ),
        )
        breaches_df = self.sums.breaches(deltas_df, outliers_df, max_abs_value or 0)
        unexpired_df = values_df.where(expires_at > timestamp_ntz_literal(batch_end))
        is_anomalous = is_outlier(humidity) | (
            expires_at
            > timestamp_ntz_literal(batch_end + self.rule.window + _MAX_CLOCK_SKEW)
        )
        run_concurrently(
            self.spark,
            lambda: self.alerts.record(
                breaches_df,
                incoming_df.withColumn("detected_at", inserted_at),
                batch_end,
                batch_id,
            ),
            lambda: self.sums.save(deltas_df, batch_end, batch_id),
            lambda: self.rare.save(unexpired_df.where(is_anomalous), batch_id),
            lambda: expiry_queue.advance(batch_end, unexpired_df.where(~is_anomalous)),
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
