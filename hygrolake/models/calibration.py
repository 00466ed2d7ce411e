"""Estimate sensor offsets relative to the fleet.

A sensor's daily mean humidity is modelled as a fleet-wide daily level, which captures seasonality
and shared weather, plus a per-sensor offset. Everything runs on daily means, so the size of each
sensor's window partition is bounded by the number of days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, count, lit

from hygrolake.operators.joins import hint_join_by_size
from hygrolake.sources.scratch import materialize

OFFSET_PASSES = 10


def sensor_offsets(daily: DataFrame, passes: int = OFFSET_PASSES) -> DataFrame:
    """Compute each sensor's mean humidity, both raw and adjusted as if all sensors had reported on the same days."""
    daily_means = daily_humidity(daily)
    global_mean = daily_means.agg(avg("humidity")).first()[0]
    return (
        with_residuals(daily_means, passes)
        .groupBy("sensor_id")
        .agg(
            count("*").alias("day_count"),
            avg("humidity").alias("raw_mean"),
            (avg("departure") + global_mean).alias("adjusted_mean"),
        )
    )


def daily_humidity(daily: DataFrame) -> DataFrame:
    """Select `sensor_id`, `day` and mean `humidity` from the daily summary, materialized for reuse across passes."""
    return materialize(
        daily.select(
            "sensor_id", "day", col("humidity_avg").cast("double").alias("humidity")
        )
    )


def with_residuals(daily_means: DataFrame, passes: int = OFFSET_PASSES) -> DataFrame:
    """Add `departure`, each mean's residual from the fleet-wide daily level.

    Levels are fitted alternately with sensor offsets, which start at 0. The means are repartitioned by
    sensor once. Only the levels, one row per day, are collected and redistributed between passes.
    """
    if passes < 1:
        raise ValueError("Fitting the levels takes at least one pass.")
    residual = col("humidity") - col("level")
    level = avg(col("humidity") - col("offset")).alias("level")
    offset = avg(residual).over(Window.partitionBy("sensor_id"))
    by_sensor = daily_means.repartition("sensor_id").persist()
    try:
        fitted = by_sensor.withColumn("offset", lit(0.0))
        for _ in range(passes):
            levels_table = fitted.groupBy("day").agg(level).toArrow()
            levels = hint_join_by_size(
                daily_means.sparkSession.createDataFrame(levels_table),
                len(levels_table),
            )
            fitted = by_sensor.join(levels, "day").withColumn("offset", offset)
    finally:
        by_sensor.unpersist()
    return daily_means.join(levels, "day").select(
        *daily_means.columns, residual.alias("departure")
    )
