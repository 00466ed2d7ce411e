"""Streaming gap detection for sensors that stop reporting."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when

from hygrolake.functions.times import (
    EPOCH,
    interval_between,
    timestamp_ntz_literal,
    seconds_between,
)
from hygrolake.operators.gaps import gaps
from hygrolake.operators.joins import lookup_join
from hygrolake.runtime import run_concurrently
from hygrolake.settings import MAX_GAP, MAX_SILENCE
from hygrolake.sources.scratch import materialize
from hygrolake.streaming.job import MicroBatchJob
from hygrolake.streaming.tables import BatchLog, BatchState

_SILENCE_SCHEMA = "sensor_id bigint, silent_since timestamp_ntz, resumed_at timestamp_ntz, silent_seconds double, status string"


class GapMonitor(MicroBatchJob):
    """Maintains the `silences` table. Expects readings ordered by `inserted_at`.

    Every row counts as a heartbeat. Rows from any sensor advance the stream time, so a gap is reported
    while still open and is closed when its sensor resumes. The state is each sensor's latest heartbeat.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        warn_after: timedelta = MAX_GAP,
        error_after: timedelta = MAX_SILENCE,
    ):
        super().__init__(spark, path)
        self.warn_after = warn_after
        self.error_after = error_after
        self.last_seen = BatchState(
            spark,
            f"{path}/state/last_seen",
            "sensor_id bigint, last_seen_at timestamp_ntz",
        )
        self.silences = BatchLog(spark, f"{path}/silences", _SILENCE_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("sensor_id", "inserted_at")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        last_seen = self.last_seen.before(batch_id)
        is_newer = isnull("last_seen_at") | (col("inserted_at") > col("last_seen_at"))
        heartbeats = (
            lookup_join(batch, last_seen, "sensor_id")
            .where(is_newer)
            .drop("last_seen_at")
            .union(last_seen)
        )
        sensor_gaps = materialize(
            gaps(
                heartbeats,
                ["sensor_id"],
                "inserted_at",
                self.warn_after,
                open_ended=True,
            )
        )
        latest_heartbeats = sensor_gaps.where(isnull("gap_end")).withColumnRenamed(
            "gap_start", "last_seen_at"
        )
        stream_time = timestamp_ntz_literal(
            latest_heartbeats.agg(F.max("last_seen_at")).first()[0] or EPOCH
        )

        end_time = coalesce("resumed_at", stream_time)
        duration = interval_between("silent_since", end_time)
        silences = (
            sensor_gaps.withColumnsRenamed(
                {"gap_start": "silent_since", "gap_end": "resumed_at"}
            )
            .where(duration > self.warn_after)
            .withColumn("silent_seconds", seconds_between("silent_since", end_time))
            .withColumn(
                "status", when(duration > self.error_after, "error").otherwise("warn")
            )
        )
        run_concurrently(
            self.spark,
            lambda: self.silences.append(
                silences.where(isnotnull("resumed_at")), batch_id
            ),
            lambda: self.silences.replace_open(silences.where(isnull("resumed_at"))),
            lambda: self.last_seen.save(latest_heartbeats, batch_id),
        )

    def result(self) -> DataFrame:
        return self.silences.read()
