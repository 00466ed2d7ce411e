"""Sensor data coverage: reporting cadence, outages, stuck values and resampling of irregular readings."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    expr,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    trunc,
    when,
    zeroifnull,
)

from hygrolake.functions.columns import alias_columns
from hygrolake.functions.measures import classify_band, hundredths, rounded_mean
from hygrolake.functions.times import (
    interval_between,
    micros_between,
    start_of_day,
    slot,
    slot_start,
    to_micros,
    to_utc,
    whole_steps_between,
)
from hygrolake.operators.gaps import gaps
from hygrolake.operators.joins import hint_shuffle_join
from hygrolake.operators.quantiles import compute_medians
from hygrolake.operators.runs import find_runs
from hygrolake.operators.series import Series
from hygrolake.operators.windows import with_next_time, deduplicate_series
from hygrolake.plans import staging
from hygrolake.plans.marts import CHART_MEASURES, one_year_before
from hygrolake.settings import (
    HUMIDITY_BANDS,
    MAX_GAP,
    MINUTES_PER_READING,
    TEMPERATURE_BANDS,
)
from hygrolake.sources.scratch import materialize

CADENCE = timedelta(minutes=MINUTES_PER_READING)
CADENCE_TOLERANCE = timedelta(minutes=1)
MIN_STUCK_READINGS = 3
MIN_FAILED_POLLS = 2


def reading_cadence(staged: DataFrame) -> DataFrame:
    """Summarize the intervals between each sensor's distinct timestamps and count those at the expected cadence."""
    timestamps = staged.select("sensor_id", "read_at_utc")
    histogram = materialize(
        with_next_time(
            timestamps, Series.of(timestamps, "sensor_id", "read_at_utc"), "next_at"
        )
        .where(col("next_at") > col("read_at_utc"))
        .groupBy("sensor_id", micros_between("read_at_utc", "next_at").alias("value"))
        .agg(count("*").alias("frequency"))
    )
    interval = col("value")
    frequency = col("frequency")
    is_on_cadence = F.abs(interval - to_micros(CADENCE)) <= to_micros(CADENCE_TOLERANCE)
    stats = histogram.groupBy("sensor_id").agg(
        F.sum(frequency).alias("interval_count"),
        F.min(interval).alias("min"),
        F.max(interval).alias("max"),
        F.sum(when(is_on_cadence, frequency).otherwise(0)).alias("half_hour_intervals"),
        F.sum(when(interval > to_micros(MAX_GAP), frequency).otherwise(0)).alias(
            "long_gaps"
        ),
    )
    seconds = {f"{name}_seconds": col(name) / 1e6 for name in ("min", "median", "max")}
    return stats.join(
        hint_shuffle_join(compute_medians(histogram, ["sensor_id"])), "sensor_id"
    ).select(
        "sensor_id",
        "interval_count",
        *alias_columns(seconds),
        "half_hour_intervals",
        "long_gaps",
    )


def fleet_outages(staged: DataFrame, max_gap: timedelta = MAX_GAP) -> DataFrame:
    """Return the periods in which no sensor reported a valid reading."""
    return gaps(staged, [], "read_at_utc", max_gap)


def find_stuck_runs(readings: DataFrame, longer_than: timedelta = MAX_GAP) -> DataFrame:
    """Find runs in which a sensor reported identical unrounded values. Duplicate rows are counted once."""
    measures = ["temperature_c", "humidity_percent"]
    valid = readings.where(staging.is_valid()).select("sensor_id", "read_at", *measures)
    series = Series.of(valid, "sensor_id", "read_at")
    aggregates = {"reading_count": (F.sum, lit(1))}
    is_stuck = (col("reading_count") >= MIN_STUCK_READINGS) & (
        interval_between("run_start", "run_end") > longer_than
    )
    neighbours = (
        lag("humidity_percent", offset).over(series.within_block(measures))
        for offset in (1, -1)
    )
    matches_neighbour = col("humidity_percent").isin(*neighbours).eqNullSafe(True)
    runs = find_runs(
        deduplicate_series(valid, series, measures),
        series,
        measures,
        aggregates,
        measures,
        keep=is_stuck,
        only=matches_neighbour,
    )
    return runs.select("sensor_id", "run_start", "run_end", "reading_count", *measures)


def poll_failure_runs(
    polls: DataFrame, min_failures: int = MIN_FAILED_POLLS
) -> DataFrame:
    """Find runs of consecutive failed polls per sensor, with the time of the next successful poll, if any."""
    outcomes = polls.select(
        "sensor_id", "polled_at", "poll_id", isnotnull("error_text").alias("failed")
    )
    series = Series.of(outcomes, "sensor_id", "polled_at")
    aggregates = {"failed_polls": (F.sum, lit(1))}
    is_outage = col("failed") & (col("failed_polls") >= min_failures)
    deduplicated = deduplicate_series(outcomes, series, ["poll_id", "failed"])
    return find_runs(
        deduplicated, series, ["failed"], aggregates, ties=["poll_id"], keep=is_outage
    ).select(
        "sensor_id",
        col("run_start").alias("first_failed_at"),
        col("run_end").alias("last_failed_at"),
        col("next_start").alias("recovered_at"),
        "failed_polls",
    )


def time_in_bands(staged: DataFrame, max_duration: timedelta = MAX_GAP) -> DataFrame:
    """Return the time each sensor spent in each dashboard colour band per local month.

    Each reading is carried forward to the sensor's next one, capped at `max_duration`. When readings
    share a timestamp, only the one shown on the dashboard is counted.
    """
    readings = staged.select(
        "sensor_id",
        "read_at_utc",
        staging.local_month(),
        "humidity_percent",
        "temperature_f",
    )
    series = Series.of(readings, "sensor_id", "read_at_utc")
    bands = {
        "temperature_f": coalesce(
            classify_band("temperature_f", TEMPERATURE_BANDS), lit("unknown")
        ),
        "humidity_percent": classify_band("humidity_percent", HUMIDITY_BANDS),
    }
    duration_micros = least(
        zeroifnull(micros_between("read_at_utc", "next_at")),
        lit(to_micros(max_duration)),
    )
    return (
        with_next_time(
            readings, series, "next_at", ties=["humidity_percent", "temperature_f"]
        )
        .where(~equal_null("next_at", "read_at_utc"))
        .groupBy("sensor_id", "month", *alias_columns(bands))
        .agg(count("*").alias("readings"), F.sum(duration_micros).alias("held"))
        .unpivot(
            ["sensor_id", "month", "readings", "held"], list(bands), "measure", "band"
        )
        .groupBy("sensor_id", "month", "measure", "band")
        .agg(
            F.sum("readings").alias("reading_count"),
            (F.sum("held") / 1e6).alias("held_seconds"),
        )
    )


def calendar_heatmap(staged: DataFrame, today: date) -> DataFrame:
    """Return daily means and half-hour slot coverage per sensor for the past year, including empty days."""
    read_at, day = col("read_at_utc"), col("day")
    means = {
        f"{prefix}_avg": rounded_mean(measure)
        for prefix, measure in CHART_MEASURES.items()
    }
    # A day has at most 50 half-hour slots, so distinct slots can be counted with a 64-bit mask.
    slots_filled = bit_count(bit_or(expr("shiftleft(1L, int(slot % 64))")))
    daily = (
        staged.where(
            (read_at >= _local_day_start_utc(one_year_before(today)))
            & (read_at < _local_day_start_utc(lit(today) + 1))
        )
        .withColumn("slot", slot(read_at, CADENCE))
        .groupBy("sensor_id", staging.local_day())
        .agg(
            count("*").alias("reading_count"),
            *alias_columns(means),
            slots_filled.alias("slots_filled"),
        )
        .withColumnRenamed("day", "read_on")
    )
    last_empty_day = (
        lead("read_on").over(Window.partitionBy("sensor_id").orderBy("read_on")) - 1
    )
    has_readings = day == col("read_on")
    return (
        daily.withColumn("until", coalesce(last_empty_day, "read_on"))
        .withColumn("day", explode(sequence("read_on", "until")))
        .select(
            "sensor_id",
            "day",
            trunc(day, "week").alias("week_start"),
            when(has_readings, col("reading_count"))
            .otherwise(0)
            .alias("reading_count"),
            *(when(has_readings, col(name)).alias(name) for name in means),
            whole_steps_between(
                _local_day_start_utc(day), _local_day_start_utc(day + 1), CADENCE
            )
            .cast("int")
            .alias("slots_expected"),
            when(has_readings, col("slots_filled")).otherwise(0).alias("slots_filled"),
        )
    )


def resample(
    staged: DataFrame, step: timedelta = CADENCE, max_gap: timedelta = MAX_GAP
) -> DataFrame:
    """Resample each sensor to fixed-interval means, linearly interpolating gaps of up to `max_gap`.

    Readings are averaged per slot before the window function, so each sensor's sort is bounded by the
    number of time slots.
    """
    measures = list(CHART_MEASURES.values())
    sensor_window = Window.partitionBy("sensor_id").orderBy("slot")
    slots = (
        staged.groupBy("sensor_id", slot("read_at_utc", step).alias("slot"))
        .agg(
            count("*").alias("reading_count"),
            *((avg(hundredths(name)) / 100).alias(name) for name in measures),
        )
        .withColumns(
            {
                f"{name}_change": lead(name).over(sensor_window) - col(name)
                for name in ["slot", *measures]
            }
        )
    )
    offset = col("ahead")
    slots_to_next = col("slot_change")
    empty_slots = when(slots_to_next <= max_gap // step, slots_to_next - 1).otherwise(0)
    interpolated = {
        name: col(name)
        + when(offset == 0, 0.0).otherwise(
            col(f"{name}_change") * offset / slots_to_next
        )
        for name in measures
    }
    return slots.withColumn("ahead", explode(sequence(lit(0), empty_slots))).select(
        "sensor_id",
        slot_start(col("slot") + offset, step).alias("slot_start"),
        when(offset == 0, col("reading_count")).otherwise(0).alias("reading_count"),
        *alias_columns(interpolated),
    )


def _local_day_start_utc(local_day: Column) -> Column:
    """Return the start of a local date as a UTC timestamp."""
    return to_utc(start_of_day(local_day))
