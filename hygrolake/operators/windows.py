"""Window functions over series of any length.

Sliding sums are computed as the difference of two cumulative sums. Spark re-aggregates a sliding frame
for every row, so its cost grows with the frame size, whereas an expanding frame costs one addition per
row. Values must therefore subtract exactly: integers, or the parts of an `ExactMean`. They must not be null.

Rows of split series are read a second time to build the block summaries. Results keep
`BLOCK_COLUMN`, so a subsequent operator on the same series avoids another shuffle.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    floor,
    greatest,
    lag,
    lead,
    posexplode,
    sequence,
    struct,
    when,
    zeroifnull,
)

from hygrolake.functions.columns import ColumnOrName
from hygrolake.functions.times import from_epoch_micros, to_epoch_micros, to_micros
from hygrolake.operators.series import BLOCK_COLUMN, Series, TieBreakers

_UNBOUNDED_PRECEDING = Window.unboundedPreceding
_FRAMES_PER_CHUNK = 16


def with_next_time(
    df: DataFrame, series: Series, output_col: str, ties: TieBreakers = ()
) -> DataFrame:
    """Add the timestamp of the next row in the series, or null for the last row."""
    blocked = series.in_blocks(df, ties)
    local_df = blocked.withColumn(
        output_col, lead(series.time).over(series.within_block(ties))
    )
    if series.is_whole:
        return local_df
    starts = series.summarize(blocked, F.min(series.time).alias("_start"))
    next_starts = starts.select(
        *series.block_keys,
        lead("_start").over(series.across_blocks()).alias("_next_start"),
    )
    return (
        series.with_summary(local_df, next_starts)
        .withColumn(output_col, coalesce(output_col, "_next_start"))
        .drop("_next_start")
    )


def with_row_number(
    df: DataFrame, series: Series, output_col: str, ties: TieBreakers = ()
) -> DataFrame:
    """Add a 1-based row number per series, ordered by time and then by `ties`. Unlike `row_number`, it is a bigint."""
    blocked = series.in_blocks(df, ties)
    local_df = blocked.withColumn(
        output_col, bigint_row_number(series.within_block(ties))
    )
    if series.is_whole:
        return local_df
    return _add_block_prefix_sums(
        local_df,
        series.summarize(blocked, count("*").alias(output_col)),
        series,
        [output_col],
    )


def deduplicate_series(
    df: DataFrame, series: Series, value_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate rows fully identified by key, time and `value_cols`, sharing the shuffle with the next operator."""
    if series.crowded_instants:
        return df.distinct()
    dedup_key = struct(series.time, *value_cols)
    is_duplicate = (
        lag(dedup_key).over(series.within_block(value_cols)).eqNullSafe(dedup_key)
    )
    return (
        series.in_blocks(df)
        .withColumn("_repeat", is_duplicate)
        .where(~col("_repeat"))
        .drop("_repeat")
    )


def running_sums(
    df: DataFrame,
    series: Series,
    value_cols: Sequence[str],
    per_instant: Sequence[str] = (),
) -> DataFrame:
    """Return one row per series and distinct timestamp t, with `value_cols` summed up to and including t.

    Columns in `per_instant` are summed over the rows at t only.
    """
    blocked = series.with_block_at(
        _prepare_amounts(df, series, [*value_cols, *per_instant]), BLOCK_COLUMN
    )
    window = series.within_block()
    sums = {
        name: F.sum(name).over(window.rowsBetween(_UNBOUNDED_PRECEDING, 0))
        for name in value_cols
    }
    sums |= {name: F.sum(name).over(window.rangeBetween(0, 0)) for name in per_instant}
    local_df = (
        blocked.withColumns(
            {**sums, "_last": _is_last_at_timestamp(series.time, window)}
        )
        .where("_last")
        .drop("_last")
    )
    if not series.cuts:
        return local_df
    return _add_block_prefix_sums(
        local_df,
        series.summarize(blocked, *_sum_columns(value_cols)),
        series,
        value_cols,
    )


def trailing_sums(
    df: DataFrame,
    series: Series,
    value_cols: Sequence[str],
    spans: Mapping[str, timedelta],
) -> DataFrame:
    """Return one row per series and distinct timestamp t, with `<column>_<label>` summed over (t - span, t].

    A row enters the window in its own (home) block and exits in the block containing its timestamp plus
    the span. It is replicated to those two blocks only. Its constant contribution to the blocks in between
    comes from the block summary, so the cost does not grow with the number of rows in a window.
    """
    exit_cols = {label: f"_exit_{label}" for label in spans}
    blocked = series.with_block_at(_prepare_amounts(df, series, value_cols), "_home")
    for label, span in spans.items():
        blocked = series.with_block_at(blocked, exit_cols[label], span)
    target_blocks = when(
        series.is_cut(), array_distinct(array("_home", *exit_cols.values()))
    ).otherwise(array("_home"))
    replicated = blocked.withColumn("_at", to_epoch_micros(series.time))
    replicated = replicated.withColumn(
        BLOCK_COLUMN, explode(target_blocks) if series.cuts else col("_home")
    )

    window = Window.partitionBy(*series.block_keys).orderBy("_at")
    cumulative_frame = window.rowsBetween(_UNBOUNDED_PRECEDING, 0)
    is_home = col(BLOCK_COLUMN) == col("_home")
    sums = {}
    for label, span in spans.items():
        expired_frame = window.rangeBetween(_UNBOUNDED_PRECEDING, -to_micros(span))
        applies_to_span = is_home | (col(BLOCK_COLUMN) == col(exit_cols[label]))
        for name in value_cols:
            value = when(applies_to_span, col(name)) if len(spans) > 1 else name
            sums[f"{name}_{label}"] = _sum_over(value, cumulative_frame) - _sum_over(
                value, expired_frame
            )
    local_df = (
        replicated.withColumns({**sums, "_last": _is_last_at_timestamp("_at", window)})
        .where(is_home & col("_last"))
        .select(*series.block_keys, from_epoch_micros("_at").alias(series.time), *sums)
    )
    if not series.has_block_within(max(spans.values())):
        return local_df
    return _add_block_prefix_sums(
        local_df,
        _carry_over_deltas(blocked, series, value_cols, exit_cols),
        series,
        list(sums),
    )


def moving_sums(
    df: DataFrame,
    series: Series,
    value_cols: Sequence[str],
    frames: Mapping[str, int],
    row_number_col: str,
    ties: TieBreakers = (),
) -> DataFrame:
    """Add a row number per series, and `<column>_<label>` summed over the last N rows for each size in `frames`.

    Split series are numbered first and then regrouped into chunks of consecutive rows. Each chunk also
    receives the preceding frame of rows as overlap.
    """
    window = Window.partitionBy(*series.keys).orderBy(series.time, *ties)
    window_exprs = {
        row_number_col: bigint_row_number(window),
        **frame_sums(window, value_cols, frames),
    }
    if series.is_whole:
        return df.withColumns(window_exprs)

    overlap = max(frames.values())
    home_chunk, last_chunk = (
        floor((col(row_number_col) + offset) / (overlap * _FRAMES_PER_CHUNK))
        for offset in (0, overlap)
    )
    chunked = (
        with_row_number(df.where(series.is_cut()), series, row_number_col, ties)
        .withColumn("_chunk", explode(sequence(home_chunk, last_chunk)))
        .withColumns(
            frame_sums(
                Window.partitionBy(*series.keys, "_chunk").orderBy(row_number_col),
                value_cols,
                frames,
            )
        )
        .where(col("_chunk") == home_chunk)
        .drop("_chunk", BLOCK_COLUMN)
    )
    return df.where(~series.is_cut()).withColumns(window_exprs).unionByName(chunked)


def bigint_row_number(window: WindowSpec) -> Column:
    """Return the 1-based row number within an ordered window, as a bigint."""
    return count("*").over(window.rowsBetween(_UNBOUNDED_PRECEDING, 0))


def frame_sums(
    window: WindowSpec, value_cols: Sequence[str], frames: Mapping[str, int]
) -> dict[str, Column]:
    """Build `<column>_<label>` sums over the last N rows of an ordered window, for each size in `frames`."""
    cumulative = {
        name: _sum_over(name, window.rowsBetween(_UNBOUNDED_PRECEDING, 0))
        for name in value_cols
    }
    return {
        f"{name}_{label}": cumulative[name]
        - _sum_over(name, window.rowsBetween(_UNBOUNDED_PRECEDING, -size))
        for label, size in frames.items()
        for name in value_cols
    }


def _sum_columns(columns: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


def _sum_over(column: ColumnOrName, frame: WindowSpec) -> Column:
    return zeroifnull(F.sum(column).over(frame))


def _is_last_at_timestamp(time_col: str, window: WindowSpec) -> Column:
    """Return whether a row is the last at its timestamp, so that its cumulative frame includes all tied rows."""
    return ~equal_null(lead(time_col).over(window), time_col)


def _prepare_amounts(
    df: DataFrame, series: Series, value_cols: Sequence[str]
) -> DataFrame:
    """Select the key, time and value columns, and pre-aggregate hot timestamps, which time blocks cannot split."""
    df = df.select(*series.keys, series.time, *value_cols)
    if not series.crowded_instants:
        return df
    hot_sums = (
        df.where(series.is_crowded())
        .groupBy(*series.keys, series.time)
        .agg(*_sum_columns(value_cols))
    )
    return df.where(~series.is_crowded()).union(hot_sums)


def _add_block_prefix_sums(
    local_df: DataFrame, deltas: DataFrame, series: Series, columns: Sequence[str]
) -> DataFrame:
    """Offset each of `columns` by the sum of its `deltas` over all preceding blocks of the series."""
    preceding = series.across_blocks().rowsBetween(_UNBOUNDED_PRECEDING, -1)
    prefix_sums = deltas.select(
        *series.block_keys,
        *(F.sum(name).over(preceding).alias(f"_{name}") for name in columns),
    )
    totals = {name: col(name) + zeroifnull(f"_{name}") for name in columns}
    return (
        series.with_summary(local_df, prefix_sums)
        .withColumns(totals)
        .select(*local_df.columns)
    )


def _carry_over_deltas(
    blocked: DataFrame,
    series: Series,
    value_cols: Sequence[str],
    exit_cols: Mapping[str, str],
) -> DataFrame:
    """Compute block-to-block deltas in the sums of rows that stay in the window for an entire block.

    A row is carried over into every block strictly between its home block and its exit block.
    """
    range_sums = (
        blocked.where(series.is_cut())
        .groupBy(*series.keys, "_home", *exit_cols.values())
        .agg(*_sum_columns(value_cols))
    )
    end_blocks = [greatest("_home", col(name) - 1) for name in exit_cols.values()]
    endpoints = range_sums.select(
        "*", posexplode(array("_home", *end_blocks)).alias("_step", BLOCK_COLUMN)
    )
    step = col("_step")
    return endpoints.groupBy(*series.block_keys).agg(
        *(
            F.sum(when(step == 0, col(name)).when(step == end_step, -col(name))).alias(
                f"{name}_{label}"
            )
            for end_step, label in enumerate(exit_cols, 1)
            for name in value_cols
        )
    )
