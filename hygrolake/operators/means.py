"""Exact sliding-window means, where an extreme outlier slows down only the windows that contain it."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, sequence, zeroifnull

from hygrolake.functions.exact_mean import DEFAULT_EXACT_MEAN, ExactMean
from hygrolake.functions.times import slot
from hygrolake.operators.joins import hint_join_by_size
from hygrolake.operators.series import Series
from hygrolake.operators.windows import running_sums
from hygrolake.sources.scratch import materialize

_HOUR = timedelta(hours=1)


def with_mean(
    sums: DataFrame,
    df: DataFrame,
    series: Series,
    output_col: str,
    outliers: DataFrame,
    max_magnitude: float,
) -> DataFrame:
    """Add a mean column to `sums`, which holds `exact_mean_terms` summed over windows ending at timestamps in `df`.

    `outliers` holds the values excluded from those sums: the series key, the `value`, and its window
    entry and exit times, `enters_at` and `leaves_at`. No value may exceed `max_magnitude`. Outliers are
    summed separately, using as many parts as needed, and only for timestamps in the hours they affect.
    """
    if max_magnitude <= DEFAULT_EXACT_MEAN.largest:
        return sums.withColumn(output_col, DEFAULT_EXACT_MEAN.mean())
    keys = series.keys
    time_col = series.time
    wide_mean = ExactMean(max_magnitude)
    outliers = materialize(outliers.select(*keys, "value", "enters_at", "leaves_at"))
    hours = explode(sequence(slot("enters_at", _HOUR), slot("leaves_at", _HOUR)))
    affected_hours = hint_join_by_size(
        outliers.select(*keys, hours.alias("hour")).distinct()
    )
    affected_rows = df.select(
        *keys, time_col, slot(time_col, _HOUR).alias("hour")
    ).join(affected_hours, [*keys, "hour"], "left_semi")
    outlier_events = outliers.selectExpr(
        *keys, "value", f"stack(2, enters_at, 1, leaves_at, -1) AS ({time_col}, sign)"
    )
    events = materialize(
        outlier_events.unionByName(affected_rows.drop("hour"), allowMissingColumns=True)
    )

    deltas = events.withColumns(
        {
            name: term * zeroifnull("sign")
            for name, term in wide_mean.amounts("value").items()
        }
    )
    outlier_sums = running_sums(
        deltas, Series.of(events, series.key, time_col), wide_mean.columns
    ).where(col("value_count") > 0)
    totals = hint_join_by_size(
        materialize(
            outlier_sums.select(*keys, time_col, wide_mean.total().alias("_total"))
        )
    )
    mean = DEFAULT_EXACT_MEAN.mean(zeroifnull("_total"))
    return sums.join(totals, [*keys, time_col], "left").select(
        *sums.columns, mean.alias(output_col)
    )
