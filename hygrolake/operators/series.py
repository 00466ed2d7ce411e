"""Split long series into blocks so that window functions run in parallel.

A window partitioned by sensor sorts the busiest sensor's entire history in one task, and an
unpartitioned window sorts all data in one. Instead, windows are partitioned by key and block, where
a block is a contiguous time range. Each operator then gets its cross-block state from a summary
with one row per block. A series that is short enough is a single block and needs no summary.
"""

import math
from bisect import bisect_right
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from itertools import accumulate, pairwise

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    collect_list,
    concat,
    get,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    spark_partition_id,
    when,
    zeroifnull,
    zip_with,
)

from hygrolake import runtime
from hygrolake.functions.columns import ColumnOrName
from hygrolake.functions.times import from_epoch_micros, to_epoch_micros, to_micros
from hygrolake.operators.joins import hint_join_by_size
from hygrolake.operators.skew import sampled
from hygrolake.sources.scratch import materialize

BLOCK_COLUMN = "_block"

TieBreakers = Sequence[ColumnOrName]


@dataclass(frozen=True)
class Series:
    """Partitioning spec for time series: the key column, the time column and the block boundaries.

    `key` identifies a series; if None, all rows form one series. The key and `time` columns must not
    contain nulls. Series in `long_keys` are split at `cuts` (epoch microseconds). `crowded_instants`
    are hot timestamps, shared by so many rows of a series that splitting by time is not enough.
    """

    key: str | None
    time: str
    long_keys: tuple = ()
    cuts: tuple[float, ...] = ()
    crowded_instants: tuple[int, ...] = ()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str | None,
        time_col: str,
        spans: Iterable[timedelta] = (),
        row_count: int | None = None,
    ) -> "Series":
        """Build a spec with boundaries at sample quantiles, so blocks are balanced even if timestamps are skewed.

        Trailing windows also replicate each row to the block where it exits the window. Pass their
        `spans`, or a single block covering the quiet period after a burst would receive the entire burst.
        """
        offsets = [0, *map(to_micros, spans)]
        key_times = df.select(
            (col(key) if key else lit(0)).alias("key"),
            to_epoch_micros(time_col).alias("at"),
        )
        with sampled(key_times, row_count) as sample:
            times = sort_array(collect_list("at"))
            entry_exit_times = sort_array(
                concat(*(collect_list(col("at") + offset) for offset in offsets))
            )
            boundaries = F.filter(
                entry_exit_times,
                lambda _, i: i % (sample.per_block * len(offsets)) == 0,
            )
            lead_times = F.slice(times, sample.crowd + 1, size(times))
            hot_times = array_compact(
                array_distinct(
                    zip_with(
                        times, lead_times, lambda ts, lead_ts: when(ts == lead_ts, ts)
                    )
                )
            )
            long_series = sample.frequent(
                "key", boundaries.alias("cuts"), hot_times.alias("crowded")
            )
        time_sets = (
            {ts for row in long_series for ts in row[name]}
            for name in ("cuts", "crowded")
        )
        boundaries, hot_times = (
            tuple(sorted(set(map(dtype, values))))
            for dtype, values in zip((float, int), time_sets)
        )
        return cls(
            key,
            time_col,
            tuple(sorted(row.key for row in long_series)),
            boundaries,
            hot_times,
        )

    @property
    def keys(self) -> list[str]:
        """The columns that identify a series."""
        return [self.key] if self.key else []

    @property
    def block_keys(self) -> list[str]:
        """The columns that identify a block."""
        return [*self.keys, BLOCK_COLUMN]

    @property
    def is_whole(self) -> bool:
        """Whether every series is a single block, in which case a plain window is sufficient."""
        return not (self.cuts or self.crowded_instants)

    def has_block_within(self, span: timedelta) -> bool:
        """Return whether an interval of length `span` can cover an entire time block."""
        return any(end - start <= to_micros(span) for start, end in pairwise(self.cuts))

    def is_cut(self) -> Column:
        """Return a predicate for rows whose series may be split into multiple blocks."""
        return col(self.key).isin(*self.long_keys) if self.key else lit(True)

    def is_crowded(self) -> Column:
        """Return a predicate for rows at a hot timestamp. It can be pushed down to the data source."""
        return self.is_cut() & col(self.time).isin(
            [from_epoch_micros(lit(ts)) for ts in self.crowded_instants]
        )

    def with_block_at(
        self, df: DataFrame, output_col: str, offset: timedelta = timedelta(0)
    ) -> DataFrame:
        """Add the number of the time block that contains each row's timestamp plus `offset`."""
        if not self.cuts:
            return df.withColumn(output_col, lit(0))
        position = when(
            self.is_cut(),
            (to_epoch_micros(self.time) + to_micros(offset)).cast("double"),
        )
        bucketizer = Bucketizer(
            splits=[-math.inf, *self.cuts, math.inf],
            inputCol="_position",
            outputCol=output_col,
        )
        bucketed = bucketizer.transform(df.withColumn("_position", position))
        return bucketed.withColumn(output_col, zeroifnull(output_col).cast("int")).drop(
            "_position"
        )

    def in_blocks(self, df: DataFrame, ties: TieBreakers = ()) -> DataFrame:
        """Add `BLOCK_COLUMN`, which is non-decreasing within a series ordered by time and then by `ties`."""
        if BLOCK_COLUMN in df.columns:
            return df
        blocked = self.with_block_at(df, BLOCK_COLUMN)
        if not self.crowded_instants:
            return blocked
        block = col(BLOCK_COLUMN)
        is_hot_block = self.is_cut() & block.isin(
            [bisect_right(self.cuts, float(ts)) for ts in self.crowded_instants]
        )
        # Range partitioning on the full sort key plus a row id splits even identical rows. Ids and range
        # boundaries can change between retries, so each is materialized before it is used.
        hot_rows = materialize(
            blocked.where(is_hot_block).withColumn(
                "_row", monotonically_increasing_id()
            )
        )
        row_count = hot_rows.count()
        num_partitions = 1 + row_count // runtime.get_block_rows(
            df.sparkSession, row_count
        )
        partitioned = hot_rows.repartitionByRange(
            num_partitions, BLOCK_COLUMN, *self.keys, self.time, *ties, "_row"
        )
        split_rows = materialize(
            partitioned.withColumn("_part", spark_partition_id()).drop("_row")
        )
        # Offset the other block numbers by the partitions inserted before them.
        max_part_ids = dict(
            split_rows.groupBy(BLOCK_COLUMN).agg(F.max("_part")).collect()
        )
        offsets = np.fromiter(
            accumulate(
                (max_part_ids.get(i, 0) for i in range(len(self.cuts) + 1)), max
            ),
            np.int32,
        )
        other_rows = blocked.where(~is_hot_block).withColumn(
            BLOCK_COLUMN, block + get(lit(offsets), block)
        )
        return other_rows.unionByName(
            split_rows.withColumn(BLOCK_COLUMN, block + col("_part")).drop("_part")
        )

    def within_block(self, ties: TieBreakers = ()) -> WindowSpec:
        """Return a window partitioned by series and block, ordered by time and then by `ties`."""
        return Window.partitionBy(*self.block_keys).orderBy(self.time, *ties)

    def summarize(self, blocked: DataFrame, *aggs: Column) -> DataFrame:
        """Aggregate the split series to one row per block."""
        return blocked.where(self.is_cut()).groupBy(*self.block_keys).agg(*aggs)

    def across_blocks(self) -> WindowSpec:
        """Return an ordered window over a series' block summaries, which number at most a few per shuffle partition."""
        return Window.partitionBy(*self.keys).orderBy(BLOCK_COLUMN)

    def with_summary(self, df: DataFrame, summary: DataFrame) -> DataFrame:
        """Left join each row to its block summary; rows of unsplit series get nulls."""
        max_rows = len(self.long_keys) * (
            len(self.cuts) + 1
        ) + runtime.MAX_BLOCKS * bool(self.crowded_instants)
        return df.join(hint_join_by_size(summary, max_rows), self.block_keys, "left")
