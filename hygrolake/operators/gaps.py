"""Gap detection for time series."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lead, lit

from hygrolake.functions.times import interval_between, seconds_between, slot


def gaps(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    threshold: timedelta,
    open_ended: bool = False,
) -> DataFrame:
    """Return `gap_start`, `gap_end` and `gap_seconds` for consecutive timestamps more than `threshold` apart.

    Such a gap cannot fit inside a slot of that width, so only each slot's first and last timestamp are
    shuffled. The sort per series is then bounded by its time range: 4,380 rows a year for two-hour slots.

    If `open_ended` is set, the last timestamp of each series is also returned, as a gap with a null end.
    """
    is_gap = coalesce(
        interval_between("gap_start", "gap_end") > threshold, lit(open_ended)
    )
    return (
        df.groupBy(*keys, slot(time_col, threshold).alias("_slot"))
        .agg(F.min(time_col).alias("_first"), F.max(time_col).alias("gap_start"))
        .withColumn(
            "gap_end", lead("_first").over(Window.partitionBy(*keys).orderBy("_slot"))
        )
        .where(is_gap)
        .select(
            *keys,
            "gap_start",
            "gap_end",
            seconds_between("gap_start", "gap_end").alias("gap_seconds")
        )
    )
