"""Compute exact positions in a global ordering without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    spark_partition_id,
)

from hygrolake.sources.scratch import materialize


def with_unique_id(df: DataFrame) -> DataFrame:
    """Add a unique `serial` column that distinguishes even identical rows, and materialize the result."""
    return materialize(df.withColumn("serial", monotonically_increasing_id()))


def with_running_total(
    df: DataFrame, order_cols: Sequence[str], weight_col: str
) -> DataFrame:
    """Add `before`, the sum of `weight_col` over all preceding rows, and `total`, its sum over all rows.

    `order_cols` must have no ties; nulls sort first. The input is read twice. Range partitions are
    summed separately, and are materialized first because recomputing could sample different boundaries.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_cols).withColumn("range", spark_partition_id())
    )
    # One row per shuffle partition, which keeps both the unpartitioned window and the broadcast small.
    partition_sums = partitioned.groupBy("range").agg(F.sum(weight_col).alias("sum"))
    global_window = Window.orderBy("range")
    partition_offsets = partition_sums.select(
        "range",
        (F.sum("sum").over(global_window) - col("sum")).alias("before"),
        F.sum("sum")
        .over(
            global_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        .alias("total"),
    )
    partition_window = (
        Window.partitionBy("range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    preceding_sum = (
        col("before") + F.sum(weight_col).over(partition_window) - col(weight_col)
    )
    return (
        partitioned.join(broadcast(partition_offsets), "range")
        .withColumn("before", preceding_sum)
        .drop("range")
    )
