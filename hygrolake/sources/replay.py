"""Replay a stored table as a stream, for backfills and for testing streaming jobs on historical data."""

from collections.abc import Iterator, Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hygrolake.functions.times import timestamp_ntz_literal
from hygrolake.sources.storage import appending


def replay(
    rows: DataFrame, time_column: str, cuts: Sequence[datetime], path: str
) -> Iterator[DataFrame]:
    """Append `rows` to `path` in chronological batches split at `cuts`. `time_column` must not contain nulls.

    Yields a stream over the directory after each batch, so that a job can process it before the next is written.
    """
    for start, end in pairwise([None, *sorted(cuts), None]):
        remaining_df = (
            rows
            if start is None
            else rows.where(col(time_column) >= timestamp_ntz_literal(start))
        )
        appending(
            remaining_df
            if end is None
            else remaining_df.where(col(time_column) < timestamp_ntz_literal(end))
        ).parquet(path)
        yield rows.sparkSession.readStream.schema(rows.schema).parquet(path)
