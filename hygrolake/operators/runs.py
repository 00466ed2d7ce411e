"""Find maximal runs of consecutive rows with equal values in the given columns (gaps and islands)."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    equal_null,
    every,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    shiftleft,
    when,
)

from hygrolake.functions.columns import ColumnOrName
from hygrolake.functions.times import interval_between
from hygrolake.operators.series import BLOCK_COLUMN, Series, TieBreakers

Aggregations = Mapping[str, tuple[Callable[[ColumnOrName], Column], ColumnOrName]]

# Number of low bits in `run_order` for the run's number within its block. The high bits hold the block number.
_PIECE_BITS = 40


def find_runs(
    df: DataFrame,
    series: Series,
    run_cols: Sequence[str],
    aggs: Aggregations,
    ties: TieBreakers = (),
    max_gap: timedelta | None = None,
    keep: Column | None = None,
    only: Column | None = None,
) -> DataFrame:
    """Return one row per run of consecutive rows that match on `run_cols` and are at most `max_gap` apart, if given.

    The output has the series key, `run_cols`, `run_start` and `run_end` (first and last timestamp),
    `next_start` (timestamp of the next row), `run_order` (increasing within a series) and `aggs`.
    Each aggregation is a function and its input. The function must be able to merge its own partial
    results, as sum, min and max can, because runs are computed per block and then merged.

    `keep` filters runs on the output columns. Runs inside a block are filtered before the shuffle.
    `only` is a row-level prefilter that skips aggregating other rows. It must hold for every row of the kept runs.
    """
    keep, only = (
        lit(True) if condition is None else condition for condition in (keep, only)
    )
    flagged = _flag_run_starts(
        series.in_blocks(df, ties), series, run_cols, ties, max_gap, only
    )
    runs = _aggregate_block_runs(flagged, series, run_cols, aggs, ties)
    if not series.is_whole:
        is_boundary = series.is_cut() & ((col("_piece") == 1) | isnull("next_start"))
        # Only a series' boundary runs, at most two per block, must be co-located. The rest stay grouped by block.
        grouped = runs.where(is_boundary | keep).withColumn(
            "_group", when(is_boundary, -1).otherwise(col(BLOCK_COLUMN))
        )
        runs = _merge_runs_across_blocks(grouped, series, run_cols, aggs, max_gap)
    return runs.where(keep).select(
        *series.keys,
        *run_cols,
        "run_start",
        "run_end",
        "next_start",
        "run_order",
        *aggs,
    )


def _continues_run(
    window: WindowSpec,
    run_cols: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: timedelta | None,
) -> Column:
    """Return whether a row, or a partial run from `start_col` to `end_col`, continues the previous one."""
    previous_end = lag(end_col).over(window)
    continues = previous_end.isNotNull()
    for name in run_cols:
        continues &= equal_null(name, lag(name).over(window))
    return (
        continues
        if max_gap is None
        else continues & (interval_between(previous_end, start_col) <= max_gap)
    )


def _cumulative_run_count(window: WindowSpec) -> Column:
    return count_if("_opens").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _flag_run_starts(
    blocked: DataFrame,
    series: Series,
    run_cols: Sequence[str],
    ties: TieBreakers,
    max_gap: timedelta | None,
    only: Column,
) -> DataFrame:
    """Return the rows matching `only`, with a run-start flag (`_opens`) and the next timestamp in the block (`_next`).

    Each block's first and last row are always kept, as they determine whether an adjacent block's run continues.
    """
    window = series.within_block(ties)
    previous_time = lag(series.time).over(window)
    next_time = lead(series.time).over(window)
    marker_cols = {
        "_opens": ~(
            only & _continues_run(window, run_cols, series.time, series.time, max_gap)
        ),
        "_next": next_time,
        "_stays": only | previous_time.isNull() | next_time.isNull(),
    }
    return blocked.withColumns(marker_cols).where("_stays")


def _aggregate_block_runs(
    flagged: DataFrame,
    series: Series,
    run_cols: Sequence[str],
    aggs: Aggregations,
    ties: TieBreakers,
) -> DataFrame:
    """Aggregate the runs within each block, numbered by `_piece`. A block's last run has a null `next_start`."""
    return (
        flagged.withColumn("_piece", _cumulative_run_count(series.within_block(ties)))
        .groupBy(*series.block_keys, "_piece", *run_cols)
        .agg(
            F.min(series.time).alias("run_start"),
            F.max(series.time).alias("run_end"),
            when(every(isnotnull("_next")), F.max("_next")).alias("next_start"),
            *(
                agg_func(column).alias(name)
                for name, (agg_func, column) in aggs.items()
            ),
        )
        .withColumn(
            "run_order",
            shiftleft(col(BLOCK_COLUMN).cast("bigint"), _PIECE_BITS) + col("_piece"),
        )
    )


def _merge_runs_across_blocks(
    runs: DataFrame,
    series: Series,
    run_cols: Sequence[str],
    aggs: Aggregations,
    max_gap: timedelta | None,
) -> DataFrame:
    """Merge the first run of each block into the preceding run if it continues that run."""
    window = Window.partitionBy(*series.keys, "_group").orderBy("run_order")
    is_start = (col("_piece") > 1) | ~_continues_run(
        window, run_cols, "run_start", "run_end", max_gap
    )
    return (
        runs.withColumns(
            {
                "_opens": is_start,
                "next_start": coalesce("next_start", lead("run_start").over(window)),
            }
        )
        .withColumn("_run", _cumulative_run_count(window))
        .groupBy(*series.keys, "_group", "_run", *run_cols)
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            max_by("next_start", "run_order").alias("next_start"),
            F.min("run_order").alias("run_order"),
            *(agg_func(name).alias(name) for name, (agg_func, _) in aggs.items()),
        )
    )
