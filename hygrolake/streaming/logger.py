"""Streaming jobs that ingest sensor polls and write readings and alerts."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    sequence,
    when,
)

from hygrolake.functions.exact_mean import is_outlier
from hygrolake.functions.measures import celsius_to_fahrenheit, finite_or_null
from hygrolake.functions.times import day_of, timestamp_ntz_literal, is_within
from hygrolake.operators.joins import hint_join_by_size, hint_shuffle_join
from hygrolake.plans.alerts import (
    DEFAULT_RULE,
    AlertRule,
    breaches,
    outliers_in_windows,
)
from hygrolake.runtime import run_concurrently
from hygrolake.sources.partitioned import PartitionedTable
from hygrolake.sources.scratch import materialize
from hygrolake.sources.storage import single_row_df
from hygrolake.sources.tables import SCHEMAS
from hygrolake.streaming.alerts import AlertLog, WindowSums
from hygrolake.streaming.job import MicroBatchJob
from hygrolake.streaming.tables import BatchState

_READINGS_SCHEMA = (
    "poll_id bigint, sensor_id bigint, read_at timestamp_ntz, temperature_c double, temperature_f double, "
    "humidity_percent double, batch_id bigint, day date"
)
_FAILURES_SCHEMA = f"{SCHEMAS['sensor_polls']}, day date"
_OUTLIERS_SCHEMA = "sensor_id bigint, read_at timestamp_ntz, humidity double"


class PollIngestion(MicroBatchJob):
    """Deduplicates polls, writing successes to `readings` and failures, with their errors, to `failed_polls`.

    Each poll is checked against its own day partition, so redeliveries are detected no matter how
    late they arrive. Validation and rounding are left to staging.
    """

    input_table = "sensor_polls"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.readings = PartitionedTable(
            spark,
            f"{path}/readings",
            _READINGS_SCHEMA,
            ["read_at"],
            partition_by=["day"],
        )
        self.failures = PartitionedTable(
            spark,
            f"{path}/failed_polls",
            _FAILURES_SCHEMA,
            ["polled_at"],
            partition_by=["day"],
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        failed = batch.where(isnotnull("error_text")).withColumn(
            "day", day_of("polled_at")
        )
        successful = _extract_successful_readings(batch)
        readings = successful.distinct().withColumns(
            {
                "temperature_f": celsius_to_fahrenheit("temperature_c"),
                "batch_id": lit(batch_id).cast("bigint"),
            }
        )
        run_concurrently(
            self.spark,
            lambda: self.readings.insert_missing(
                successful, readings, ["read_at", "poll_id"]
            ),
            lambda: self.failures.insert_missing(
                failed, failed.distinct(), ["polled_at", "poll_id"]
            ),
        )

    def result(self) -> DataFrame:
        return self.readings.read().drop("batch_id", "day")


class Logger(PollIngestion):
    """Ingests polls and evaluates the alert rule at each poll time. Expects input ordered by `polled_at`.

    Each batch saves per-sensor window sums as of its median poll time, which is robust to clock
    skew. The next batch updates them incrementally, reading only the stored rows that have since
    entered or left the window. Polls outside the incremental range, such as all polls after a long
    gap, are evaluated from the day partitions that their windows overlap.
    """

    def __init__(self, spark: SparkSession, path: str, rule: AlertRule = DEFAULT_RULE):
        super().__init__(spark, path)
        self.rule = rule
        self.alerts = AlertLog(spark, path, rule, "threshold double, window_hours int")
        self.sums = WindowSums(spark, path, rule)
        self.outliers = BatchState(spark, f"{path}/state/outliers", _OUTLIERS_SCHEMA)
        self.clock = BatchState(
            spark, f"{path}/state/clock", "clock timestamp_ntz, window_hours int"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        super().process(batch, batch_id)
        read_at = col("read_at")
        window = self.rule.window
        new_rows = self.readings.read_since(
            _extract_successful_readings(batch), "read_at"
        ).where(col("batch_id") == batch_id)
        clock_row = (
            self.clock.before(batch_id)
            .where(col("window_hours") == self.rule.window_hours)
            .first()
        )
        state_time = clock_row.clock if clock_row else datetime.min
        in_range = read_at.between(
            timestamp_ntz_literal(state_time),
            timestamp_ntz_literal(state_time + window),
        )
        time_aggs = [
            percentile_approx(read_at, 0.5, 100),
            F.max(read_at),
            F.max(when(in_range, read_at)),
        ]
        median_time, max_time, max_in_range_time, out_of_range_count = new_rows.agg(
            *time_aggs, count_if(~in_range)
        ).first()
        if max_time is None:
            self.alerts.skip(batch_id)
            for state in (self.sums.state, self.outliers, self.clock):
                state.hand_on(batch_id)
            return

        if state_time <= median_time <= state_time + window:
            deltas, outliers = self._changes(
                state_time, max_in_range_time, new_rows, batch_id
            )
            max_abs_outlier = outliers.agg(F.max(F.abs("humidity"))).first()[0] or 0
            breach_rows = self.sums.breaches(
                deltas, outliers_in_windows(outliers, self.rule), max_abs_outlier
            ).drop("value_count")
            if out_of_range_count:
                breach_rows = breach_rows.unionByName(
                    self._breaches_from_days(new_rows.where(~in_range))
                )
        else:
            window_readings = self._values(median_time - window, median_time)
            deltas, outliers = self.sums.changes(
                window_readings, read_at, 1
            ), window_readings.where(is_outlier("humidity"))
            breach_rows = self._breaches_from_days(new_rows)
        in_state_window = is_within(read_at, median_time - window, median_time)
        next_clock = single_row_df(self.spark).select(
            timestamp_ntz_literal(median_time).alias("clock")
        )
        checks = new_rows.withColumn("detected_at", read_at)
        run_concurrently(
            self.spark,
            lambda: self.alerts.record(
                self.rule.described(breach_rows), checks, max_time, batch_id
            ),
            lambda: self.sums.save(deltas, median_time, batch_id),
            lambda: self.outliers.save(outliers.where(in_state_window), batch_id),
            lambda: self.clock.save(self.rule.described(next_clock), batch_id),
        )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _values(self, start: datetime, end: datetime) -> DataFrame:
        """Load the readings in a time range of at most one window, adding `humidity` (null if not finite)."""
        partitions = [
            (start.date() + timedelta(days=offset),)
            for offset in range((end.date() - start.date()).days + 1)
        ]
        rows = self.readings.read(partitions).where(is_within("read_at", start, end))
        return rows.withColumn("humidity", finite_or_null("humidity_percent"))

    def _changes(
        self, state_time: datetime, end: datetime, new_rows: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the window sum deltas from `state_time` onward, and the outliers too large to include in the sums."""
        read_at = col("read_at")
        window = self.rule.window
        late_rows = new_rows.where(is_within(read_at, state_time - window, state_time))
        entering_rows = self._values(state_time, end).union(
            late_rows.withColumn("humidity", finite_or_null("humidity_percent"))
        )
        needs_check = (col("batch_id") == batch_id) & (
            read_at >= timestamp_ntz_literal(state_time)
        )
        deltas = (
            self.sums.carried(batch_id, state_time)
            .unionByName(
                self.sums.changes(
                    entering_rows,
                    greatest(read_at, timestamp_ntz_literal(state_time)),
                    1,
                    needs_check,
                )
            )
            .unionByName(
                self.sums.changes(
                    self._values(state_time - window, end - window),
                    read_at + window,
                    -1,
                )
            )
        )
        previous_outliers = self.outliers.before(batch_id)
        return deltas, previous_outliers.unionByName(
            entering_rows.where(is_outlier("humidity")).select(
                *previous_outliers.columns
            )
        )

    def _breaches_from_days(self, polls: DataFrame) -> DataFrame:
        """Compute breaches at the given stored polls' times from their sensors' readings in the overlapping days."""
        window_days = sequence(day_of(col("read_at") - self.rule.window), "day")
        sensor_days = materialize(
            polls.select("sensor_id", explode(window_days).alias("day")).distinct()
        )
        stored_readings = self.readings.read(self.readings.partitions_of(sensor_days))
        breach_rows = breaches(
            stored_readings.join(
                hint_join_by_size(sensor_days), ["sensor_id", "day"], "left_semi"
            ),
            self.rule,
        )
        poll_times = polls.select(
            "sensor_id", col("read_at").alias("detected_at")
        ).distinct()
        return breach_rows.join(
            hint_shuffle_join(poll_times), ["sensor_id", "detected_at"], "left_semi"
        )


def _extract_successful_readings(polls: DataFrame) -> DataFrame:
    readings = polls.where(isnull("error_text")).withColumnRenamed(
        "polled_at", "read_at"
    )
    return readings.withColumn("day", day_of("read_at"))
