"""Incremental tracking of high-humidity streaks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when

from hygrolake.functions.measures import TOTAL_TYPE, rounded_ratio, two_places
from hygrolake.operators.joins import lookup_join
from hygrolake.operators.runs import find_runs
from hygrolake.operators.series import Series
from hygrolake.operators.windows import deduplicate_series
from hygrolake.plans import staging
from hygrolake.plans.streaks import meets_min_duration
from hygrolake.runtime import run_concurrently
from hygrolake.settings import HIGH_HUMIDITY
from hygrolake.sources.scratch import materialize
from hygrolake.sources.storage import column_names
from hygrolake.streaming.job import MicroBatchJob
from hygrolake.streaming.tables import BatchLog, BatchState

# A segment is a single poll, or a run of polls that starts with `poll_id` and ends at `polled_at`.
_SEGMENT_SCHEMA = (
    "sensor_id bigint, poll_id bigint, streak_start timestamp_ntz, polled_at timestamp_ntz, reading_count bigint, "
    f"humidity_sum {TOTAL_TYPE}, peak_humidity decimal(5,2), is_high boolean"
)
_STREAK_SCHEMA = (
    "first_poll_id bigint, sensor_id bigint, streak_start timestamp_ntz, streak_end timestamp_ntz, "
    "reading_count bigint, avg_humidity decimal(5,2), peak_humidity decimal(5,2), is_open boolean"
)
_POLL_SCHEMA = "poll_id bigint, sensor_id bigint, polled_at timestamp_ntz"


class StreakTracker(MicroBatchJob):
    """Maintains the `streaks` table. Expects each sensor's polls ordered by `polled_at`.

    The next batch may contain more polls at a sensor's latest timestamp, so the state stores those
    polls individually and the preceding run as a single row. Polls older than that timestamp are
    redelivered or out of order, and are routed to `overtaken_polls`.
    """

    input_table = "sensor_polls"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.tails = BatchState(spark, f"{path}/state/tails", _SEGMENT_SCHEMA)
        self.overtaken = BatchLog(spark, f"{path}/overtaken_polls", _POLL_SCHEMA)
        self.streaks = BatchLog(spark, f"{path}/streaks", _STREAK_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        humidity = two_places("humidity_percent")
        segment_columns = {
            "streak_start": col("polled_at"),
            "reading_count": lit(1),
            "humidity_sum": humidity.cast(TOTAL_TYPE),
            "peak_humidity": humidity,
            "is_high": humidity >= HIGH_HUMIDITY,
        }
        valid_polls = stream.where(isnull("error_text") & staging.has_valid_measures())
        return valid_polls.withColumns(segment_columns).select(
            *column_names(_SEGMENT_SCHEMA)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        polled_at = col("polled_at")
        is_from_state = col("is_held")
        newest_at = col("newest_at")
        previous_tails = self.tails.before(batch_id).withColumn("is_held", lit(True))
        segments = batch.withColumn("is_held", lit(False)).unionByName(previous_tails)
        latest_times = segments.groupBy("sensor_id").agg(
            F.max(when(is_from_state, polled_at)).alias("held_at"),
            F.max(polled_at).alias("newest_at"),
        )
        with_latest_times = lookup_join(
            segments, materialize(latest_times), "sensor_id"
        )
        is_in_order = is_from_state | isnull("held_at") | (polled_at >= col("held_at"))

        series = Series.of(segments, "sensor_id", "polled_at")
        deduplicated = deduplicate_series(
            with_latest_times.where(is_in_order).drop("is_held", "held_at"),
            series,
            ["poll_id"],
        )
        with_merge_key = deduplicated.withColumn(
            "single_poll", when(polled_at == newest_at, col("poll_id"))
        )
        merged = materialize(
            _merge_adjacent_segments(with_merge_key, series, "newest_at", "single_poll")
        )
        in_tail = (polled_at == newest_at) | (col("next_start") == newest_at)
        tails = merged.where(in_tail).select(*column_names(_SEGMENT_SCHEMA))
        run_concurrently(
            self.spark,
            lambda: self.streaks.append(
                _segments_to_streaks(merged.where(~in_tail)), batch_id
            ),
            lambda: self.streaks.replace_open(
                _segments_to_streaks(_merge_adjacent_segments(tails, series))
            ),
            lambda: self.tails.save(tails, batch_id),
            lambda: self.overtaken.append(
                with_latest_times.where(~is_in_order), batch_id
            ),
        )

    def result(self) -> DataFrame:
        return self.streaks.read()


def _merge_adjacent_segments(
    segments: DataFrame, series: Series, *extra_keys: str
) -> DataFrame:
    """Merge consecutive segments that have the same values for `is_high` and `extra_keys`."""
    aggregations = {
        "first": (F.min, struct("streak_start", "poll_id")),
        "reading_count": (F.sum, "reading_count"),
        "humidity_sum": (F.sum, "humidity_sum"),
        "peak_humidity": (F.max, "peak_humidity"),
    }
    return find_runs(
        segments, series, ["is_high", *extra_keys], aggregations, ties=["poll_id"]
    ).select(
        "sensor_id",
        "first.poll_id",
        "first.streak_start",
        col("run_end").alias("polled_at"),
        "reading_count",
        col("humidity_sum").cast(TOTAL_TYPE),
        "peak_humidity",
        "is_high",
        "next_start",
        *extra_keys,
    )


def _segments_to_streaks(segments: DataFrame) -> DataFrame:
    return segments.where(col("is_high") & meets_min_duration()).withColumns(
        {
            "first_poll_id": col("poll_id"),
            "streak_end": col("polled_at"),
            "avg_humidity": rounded_ratio("humidity_sum", "reading_count"),
            "is_open": isnull("next_start"),
        }
    )
