"""Incrementally export readings to bronze using a per-sensor event-time watermark."""

import logging
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    row_number,
    shiftright,
    struct,
    translate,
    when,
    zeroifnull,
)

from hygrolake.functions.times import (
    EPOCH,
    day_of,
    interval_between,
    timestamp_ntz_literal,
    start_of_month,
)
from hygrolake.operators.joins import hint_join_by_size, lookup_join
from hygrolake.sources import fleet_export
from hygrolake.sources.marks import (
    EXPORT_FIELD,
    ProgressStore,
    advance,
    parse_watermarks,
)
from hygrolake.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

NO_OVERLAP = timedelta(0)
BACKTEST_OVERLAP_HOURS = (0, 1, 6, 24, 72, 168, 720)

# A sensor is current unless its watermark lags the fleet median by more than this.
_EXPECTED_WATERMARK_LAG = timedelta(days=2)
# Maximum number of current sensor ID ranges to push down, longest first. Ranges are found within blocks of IDs.
_MAX_PUSHDOWN_RANGES = 16
_ID_BLOCK_BITS = 20


def with_watermark(
    readings: DataFrame,
    marks: DataFrame,
    overlap: timedelta = NO_OVERLAP,
    mark_count: int | None = None,
) -> DataFrame:
    """Add each sensor's `watermark` minus `overlap`. Missing or unparseable watermarks default to the Unix epoch."""
    watermarks = parse_watermarks(marks).withColumn(
        "watermark", col("watermark") - overlap
    )
    joined = lookup_join(readings, watermarks, "sensor_id", mark_count)
    return joined.withColumn(
        "watermark", coalesce("watermark", timestamp_ntz_literal(EPOCH - overlap))
    )


def get_pending_readings(
    readings: DataFrame, marks: DataFrame, overlap: timedelta = NO_OVERLAP
) -> DataFrame:
    """Return the readings for the next export: those strictly after their `watermark`.

    A single time cutoff is pushed down to the source for all current sensors. Before the cutoff, only
    sensor IDs and timestamps are scanned to check whether sensors with a lagging or missing watermark
    have pending rows. Older measures are read only if they do.
    """
    read_at = col("read_at")
    sensor_id = col("sensor_id")
    watermarks = parse_watermarks(marks)
    mark_count, median = watermarks.agg(
        count("*"), percentile_approx("watermark", 0.5)
    ).first()

    def filter_pending(df: DataFrame) -> DataFrame:
        return with_watermark(df, marks, overlap, mark_count).where(
            read_at > col("watermark")
        )

    if median is None:
        return filter_pending(readings)
    min_watermark = timestamp_ntz_literal(median) - _EXPECTED_WATERMARK_LAG
    is_current = _sensor_range_filter(
        watermarks.where(col("watermark") >= min_watermark)
    )
    cutoff = min_watermark - overlap
    recent = readings.where(read_at > cutoff)
    older = readings.where((read_at <= cutoff) & ~is_current)
    min_read_at, min_id, max_id = (
        filter_pending(older)
        .agg(F.min(read_at), F.min(sensor_id), F.max(sensor_id))
        .first()
    )
    if min_read_at is None:
        return filter_pending(recent)
    return filter_pending(
        recent.union(
            older.where(
                (read_at >= timestamp_ntz_literal(min_read_at))
                & sensor_id.between(min_id, max_id)
            )
        )
    )


def export_readings(
    readings: DataFrame,
    bronze_path: str,
    marks: ProgressStore,
    overlap: timedelta = NO_OVERLAP,
) -> int:
    """Append pending readings to bronze, then advance the watermarks. Return the exported row count.

    Writes are at-least-once: a failure between the two steps makes the next run write the same rows
    again. Silver deduplicates them, whereas the reverse order would lose data. Files and watermarks come
    from one materialized snapshot of the pending rows, so concurrent appends to the source are safe.

    A late reading that arrives behind the watermark is never exported. Set `overlap` to re-export that
    lookback period before each watermark and pick up the late readings within it.
    """
    fleet_export.validate_writer_type(
        readings.sparkSession, bronze_path, is_stream=False
    )
    with scratch_scope(readings.sparkSession):
        pending = materialize(get_pending_readings(readings, marks.read(), overlap))
        if row_count := pending.count():
            fleet_export.append(pending, bronze_path)
            high_watermark = greatest(F.max("read_at"), F.max("watermark") + overlap)
            new_watermarks = pending.groupBy("sensor_id").agg(
                high_watermark.alias("newest")
            )
            advance(
                marks,
                new_watermarks,
                EXPORT_FIELD,
                translate(col("newest").cast("string"), " ", "T"),
            )
    log.info("Exported %d readings to %s", row_count, bronze_path)
    return row_count


def summarize_backlog(readings: DataFrame, marks: DataFrame) -> DataFrame:
    """Return the watermark state, pending counts and post-export watermark for each sensor in either input."""
    pending_at = when(col("read_at") > col("watermark"), col("read_at"))
    monthly_backlog = (
        with_watermark(readings, marks)
        .groupBy("sensor_id", start_of_month(pending_at).alias("month"))
        .agg(count(pending_at).alias("pending_rows"), F.max(pending_at).alias("newest"))
    )
    states = parse_watermarks(marks).withColumn(
        "mark_state", when(isnull("watermark"), "unreadable").otherwise("ok")
    )
    old_watermark = coalesce(F.max("watermark"), timestamp_ntz_literal(EPOCH))
    return (
        monthly_backlog.unionByName(states, allowMissingColumns=True)
        .groupBy("sensor_id")
        .agg(
            coalesce(F.max("mark_state"), lit("missing")).alias("mark_state"),
            old_watermark.alias("old_watermark"),
            zeroifnull(F.sum("pending_rows")).alias("pending_rows"),
            count("month").alias("pending_months"),
            coalesce(F.max("newest"), old_watermark).alias("new_watermark"),
        )
    )


def find_missed_readings(readings: DataFrame) -> DataFrame:
    """Return the late readings that a nightly export misses because they arrived behind the watermark.

    `has_exported_twin` indicates whether another row with the same sensor and timestamp was exported.
    """
    join_keys = ["read_at", "sensor_id"]
    arrivals = _with_nightly_watermarks(readings)
    is_exported = col("read_at") > col("watermark")
    missed = materialize(arrivals.where(~is_exported))
    missed_keys = missed.select(*join_keys).distinct()
    key_count = missed_keys.count()
    exported = arrivals.where(is_exported).select(*join_keys, lit(True).alias("twin"))
    duplicates = materialize(
        exported.join(
            hint_join_by_size(missed_keys, key_count), join_keys, "left_semi"
        ).distinct()
    )
    return missed.join(
        hint_join_by_size(duplicates, key_count), join_keys, "left"
    ).select(
        "sensor_id",
        "read_at",
        "inserted_at",
        "watermark",
        isnotnull("twin").alias("has_exported_twin"),
    )


def overlap_backtest(
    readings: DataFrame, overlap_hours: Sequence[int] = BACKTEST_OVERLAP_HOURS
) -> DataFrame:
    """For each overlap, count the late readings a nightly export would recover and those it would still miss.

    As in silver, readings are deduplicated by sensor and timestamp. Those with a duplicate that was
    exported on time are excluded.
    """
    lateness = col("behind")
    counts = [
        struct(
            lit(hours).alias("overlap_hours"),
            count_if(lateness < timedelta(hours=hours)).alias("rescued_rows"),
            count_if(lateness >= timedelta(hours=hours)).alias("lost_rows"),
        )
        for hours in overlap_hours
    ]
    missed = find_missed_readings(readings).where(~col("has_exported_twin"))
    late = missed.groupBy("sensor_id", "read_at").agg(
        F.min(interval_between("read_at", "watermark")).alias("behind")
    )
    return late.agg(array(*counts).alias("counts")).select(inline("counts"))


def _sensor_range_filter(sensors: DataFrame) -> Column:
    """Build a pushdown predicate matching the longest ranges of consecutive IDs in `sensors`."""
    block_id = shiftright("sensor_id", _ID_BLOCK_BITS)
    run_id = col("sensor_id") - (
        row_number().over(Window.partitionBy("block").orderBy("sensor_id")) - 1
    )
    runs = (
        sensors.withColumn("block", block_id)
        .withColumn("run", run_id)
        .groupBy("block", "run")
    )
    longest = runs.agg(
        F.min("sensor_id").alias("first"), count("*").alias("size")
    ).orderBy(desc("size"), "first")
    predicates = [
        f"sensor_id BETWEEN {row.first} AND {row.first + row.size - 1}"
        for row in longest.take(_MAX_PUSHDOWN_RANGES)
    ]
    return expr(" OR ".join(["false", *predicates]))


def _with_nightly_watermarks(readings: DataFrame) -> DataFrame:
    """Return timestamped readings with their `watermark` on arrival, assuming an export at the end of each UTC day."""
    arrivals = readings.where(isnotnull("read_at")).select(
        "sensor_id", "read_at", "inserted_at", day_of("inserted_at").alias("night")
    )
    preceding_window = (
        Window.partitionBy("sensor_id")
        .orderBy("night")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    watermarks = (
        arrivals.groupBy("sensor_id", "night")
        .agg(F.max("read_at").alias("newest"))
        .withColumn(
            "watermark",
            greatest(
                F.max("newest").over(preceding_window), timestamp_ntz_literal(EPOCH)
            ),
        )
        .drop("newest")
    )
    return arrivals.join(
        hint_join_by_size(materialize(watermarks)), ["sensor_id", "night"]
    ).drop("night")
