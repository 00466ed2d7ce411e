"""Detect data skew by sampling for hot values that have too many rows for one task."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, count

from hygrolake import runtime

_SAMPLES_PER_BLOCK = 32
_HOT_VALUE_BLOCKS = 4


@dataclass(frozen=True)
class Sample:
    """A sample of a table of about `table_rows` rows, where `per_block` sampled rows represent one block.

    `runtime.get_block_rows` caps the block count under any configuration, limiting the sample to a million rows.
    The sample stays in Spark and only affects work distribution, so results do not depend on it.
    """

    rows: DataFrame
    per_block: int
    table_rows: int

    @property
    def crowd(self) -> int:
        """The hot value threshold. A value sampled more often than this would fill several blocks."""
        return _HOT_VALUE_BLOCKS * self.per_block

    def frequent(self, key: str, *aggs: Column) -> list[Row]:
        """Collect the hot values of `key`, each with `aggs` computed over its sampled rows."""
        key_stats = self.rows.groupBy(key).agg(count("*").alias("_drawn"), *aggs)
        return key_stats.where(col("_drawn") > self.crowd).drop("_drawn").collect()


@contextmanager
def sampled(rows: DataFrame, row_count: int | None = None) -> Iterator[Sample]:
    """Sample a DataFrame of a few narrow columns in a single pass.

    If `row_count` is omitted, it is estimated from an initial sample large enough for the smallest
    block size. That sample is cached and then subsampled.
    """
    spark, fraction = rows.sparkSession, 1.0
    if row_count is None:
        fraction = min(1.0, _SAMPLES_PER_BLOCK / runtime.get_block_rows(spark, 0))
        rows = rows.sample(fraction, seed=1).persist()
    try:
        table_rows = int(rows.count() / fraction) if row_count is None else row_count
        block_rows = runtime.get_block_rows(spark, table_rows)
        per_block = min(_SAMPLES_PER_BLOCK, block_rows)
        yield Sample(
            rows.sample(min(1.0, per_block / block_rows / fraction), seed=1 << 32),
            per_block,
            table_rows,
        )
    finally:
        if row_count is None:
            rows.unpersist()
