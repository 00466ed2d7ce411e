"""Join helpers that check row counts before broadcasting and avoid per-key Cartesian products."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    sequence,
    zeroifnull,
)

from hygrolake import runtime
from hygrolake.functions.times import timestamp_ntz_literal, slot
from hygrolake.operators.skew import sampled


def _is_broadcastable(df: DataFrame, max_rows: float | None = None) -> bool:
    return (
        df.count() if max_rows is None else max_rows
    ) <= runtime.get_max_broadcast_rows(df.sparkSession)


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side that grows with the data, so a low size estimate cannot trigger a broadcast."""
    return df.hint("merge")


def hint_join_by_size(df: DataFrame, max_rows: float | None = None) -> DataFrame:
    """Hint a broadcast join for a narrow DataFrame if it is small enough, and a shuffle join otherwise.

    Triggers a count unless the caller supplies an upper bound in `max_rows`.
    """
    return broadcast(df) if _is_broadcastable(df, max_rows) else hint_shuffle_join(df)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, max_rows: float | None = None
) -> DataFrame:
    """Left join with a narrow lookup table that has one row per key. Join keys must not be null.

    If `lookup_df` is too large to broadcast, only its rows for hot keys are broadcast. The remaining,
    evenly distributed keys use a shuffle join.
    """
    if _is_broadcastable(lookup_df, max_rows):
        return df.join(broadcast(lookup_df), key, "left")
    with sampled(df.select(key)) as sample:
        is_hot_key = col(key).isin([row[key] for row in sample.frequent(key)])
    hot_joined = df.where(is_hot_key).join(
        broadcast(lookup_df.where(is_hot_key)), key, "left"
    )
    return hot_joined.unionByName(
        df.where(~is_hot_key).join(hint_shuffle_join(lookup_df), key, "left")
    )


def range_join(
    points: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    time_col: str,
    bound_cols: tuple[str, str],
    bucket_width: timedelta,
    how: str = "inner",
) -> DataFrame:
    """Join each point to the ranges with the same key that contain its `time_col`, which must not be null.

    `bound_cols` names the inclusive start and end columns. Each range is exploded into the time buckets
    it overlaps. This allows an equi-join that compares each point only with nearby ranges and spreads
    hot keys across buckets. `ranges` is read twice.
    """
    low, high = map(col, bound_cols)
    range_aliases = {name: f"_range_{name}" for name in [*keys, "_bucket"]}
    bucketed_ranges = (
        ranges.where(low <= high)
        .withColumn(
            "_bucket",
            explode(sequence(slot(low, bucket_width), slot(high, bucket_width))),
        )
        .withColumnsRenamed(range_aliases)
    )
    # If the timestamp or bucket were nullable, Spark would evaluate them again at the scan just for a null check.
    ts = coalesce(time_col, timestamp_ntz_literal(datetime.min))
    bucketed_points = points.withColumn(
        "_bucket", zeroifnull(slot(time_col, bucket_width))
    )
    conditions = [
        ts.between(low, high),
        *(col(name) == col(alias) for name, alias in range_aliases.items()),
    ]
    return bucketed_points.join(
        hint_join_by_size(bucketed_ranges), conditions, how
    ).drop("_bucket", *range_aliases.values())
