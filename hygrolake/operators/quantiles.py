"""Exact quantiles from histograms, whose rows hold the grouping keys, a `value` and its `frequency`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, log2, when

from hygrolake.operators.joins import hint_join_by_size
from hygrolake.sources.scratch import materialize

QUARTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}

_BUCKETS_PER_DOUBLING = 1024


def with_ranks(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each value's cumulative frequency as `last_rank` and its group's total frequency as `value_count`.

    Window partition size depends on the number of distinct values, not on the original row count.
    """
    window = Window.partitionBy(*keys).orderBy("value")
    start = Window.unboundedPreceding
    return histogram.withColumns(
        {
            "last_rank": F.sum("frequency").over(
                window.rowsBetween(start, Window.currentRow)
            ),
            "value_count": F.sum("frequency").over(
                window.rowsBetween(start, Window.unboundedFollowing)
            ),
        }
    )


def quantile(fraction: float) -> Column:
    """Return an aggregate over `with_ranks` output that selects the value at rank ceil(fraction * value_count)."""
    return F.min(when(col("last_rank") >= fraction * col("value_count"), col("value")))


def compute_medians(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's `median`, even for groups too large to sort in one task. Values must be positive.

    Counts over narrow log-scale buckets locate the bucket containing the median, and only that bucket
    is sorted. `histogram` is read twice and should be materialized.
    """
    bucket = floor(log2("value") * _BUCKETS_PER_DOUBLING)
    frequency = col("frequency")
    target_rank = col("_wanted")
    median_buckets = (
        with_ranks(
            histogram.groupBy(*keys, bucket.alias("value")).agg(
                F.sum(frequency).alias("frequency")
            ),
            keys,
        )
        .withColumn(
            "_wanted", ceil(col("value_count") / 2) - (col("last_rank") - frequency)
        )
        .where(target_rank.between(1, frequency))
        .select(*keys, col("value").alias("_bucket"), target_rank)
    )
    candidates = histogram.withColumn("_bucket", bucket).join(
        hint_join_by_size(materialize(median_buckets)), [*keys, "_bucket"]
    )
    return (
        with_ranks(candidates, keys)
        .where(col("last_rank") >= target_rank)
        .groupBy(*keys)
        .agg(F.min("value").alias("median"))
    )
