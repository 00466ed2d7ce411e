"""Top-N selection per group and deduplication by key."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number, xxhash64

from hygrolake import runtime
from hygrolake.functions.columns import ColumnOrName
from hygrolake.operators.skew import sampled


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with their `rank`.

    Spark also applies the limit before the shuffle, so a large group shuffles only `limit` rows per task.
    """
    ranked = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(col("rank") <= limit).withColumn(
        "rank", col("rank").cast("bigint")
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by `order_by` where `dropDuplicates` would keep an arbitrary one."""
    return top_n_per_group(df, keys, order_by, 1).drop("rank")


def first_per_key_range_partitioned(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate like `first_per_key`, using a single shuffle that also range-partitions and sorts by key.

    `df` is sampled twice, so it should be cheap to read. Range partitioning cannot split a key, so hot
    keys with too many rows for one task are deduplicated first.
    """
    key_hash = xxhash64(*keys)
    with sampled(df.select(*keys)) as sample:
        num_partitions = runtime.sorting_tasks(df.sparkSession, sample.table_rows)
        hash_sample = replace(sample, rows=sample.rows.select(key_hash.alias("digest")))
        hot_hashes = (
            [row.digest for row in hash_sample.frequent("digest")]
            if num_partitions > 1
            else []
        )
    if hot_hashes:
        is_hot_key = key_hash.isin(hot_hashes)
        df = df.where(~is_hot_key).unionByName(
            first_per_key(df.where(is_hot_key), keys, order_by)
        )
    return first_per_key(df.repartitionByRange(num_partitions, *keys), keys, order_by)
