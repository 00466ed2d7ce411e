"""Tables with idempotent writes, so that a micro-batch can be safely replayed.

Most jobs keep their state here rather than in the state store. A keyed state function sends all
rows for a hot sensor through one task, whereas a table can be joined to the batch and processed by
the same parallel operators as historical data. Tables also accept late rows for any past day
without holding that day in memory.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hygrolake.operators.joins import hint_shuffle_join
from hygrolake.sources.files import exists, has_flag, set_flag
from hygrolake.sources.partitioned import PartitionedTable
from hygrolake.sources.storage import (
    column_names,
    empty_df,
    load_recursive,
    overwrite_table,
)


@dataclass(frozen=True)
class BatchState:
    """State persisted between batches. Writes alternate between two directories to keep a replay's input intact."""

    spark: SparkSession
    path: str
    schema: str

    def before(self, batch_id: int) -> DataFrame:
        """Return the state saved by the previous batch."""
        if batch_id == 0:
            return empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            f"{self.path}/{(batch_id - 1) % 2}"
        )

    def save(self, rows: DataFrame, batch_id: int) -> None:
        """Save this batch's state. Every batch must call either `save` or `hand_on`."""
        overwrite_table(
            rows.select(*column_names(self.schema)), f"{self.path}/{batch_id % 2}"
        )

    def hand_on(self, batch_id: int) -> None:
        """Carry the previous batch's state forward unchanged."""
        self.save(self.before(batch_id), batch_id)


@dataclass(frozen=True)
class BatchLog:
    """A Parquet table to which each batch appends a partition of finalized rows.

    Rows that later input may still change are stored in the `batch=open` partition, which each batch
    overwrites. This allows updates without rewriting history, while all rows read as one table.

    Batches are grouped into spans of `span_batches`. Each completed span is compacted into one partition.
    """

    spark: SparkSession
    path: str
    schema: str
    span_batches: int = 500

    def read(self) -> DataFrame:
        """Return both finalized and open rows."""
        return load_recursive(self.spark, self.path, self.schema)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch's finalized rows, overwriting any from an earlier attempt of that batch."""
        self.compact(batch_id)
        self._write(rows, f"span={batch_id // self.span_batches}/batch={batch_id}")

    def replace_open(self, rows: DataFrame) -> None:
        """Overwrite the open partition with `rows`."""
        self._write(rows, "span=open/batch=open")

    def compact(self, batch_id: int) -> None:
        """Compact the previous span if this batch starts a new one. A replay resumes from the staged copy."""
        span_path = f"{self.path}/span={batch_id // self.span_batches - 1}"
        staging_path = f"{self.path}/_compaction/rows"
        flag_path = f"{self.path}/_compaction/unpublished"
        if batch_id % self.span_batches or not (
            has_flag(self.spark, flag_path) or exists(self.spark, span_path)
        ):
            return
        if not has_flag(self.spark, flag_path):
            overwrite_table(
                load_recursive(self.spark, span_path, self.schema).hint("rebalance"),
                staging_path,
            )
            set_flag(self.spark, flag_path)
        writer = (
            load_recursive(self.spark, staging_path, self.schema)
            .withColumn("batch", lit("all"))
            .write.partitionBy("batch")
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            span_path
        )
        set_flag(self.spark, flag_path, False)

    def _write(self, rows: DataFrame, partition_dir: str) -> None:
        overwrite_table(
            rows.select(*column_names(self.schema)), f"{self.path}/{partition_dir}"
        )


def upsert_totals(
    table: PartitionedTable,
    deltas: DataFrame,
    batch_id: int,
    key_columns: Sequence[str],
    merge_aggs: Sequence[Column],
    add_derived_columns: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge a batch's partial aggregates into an aggregate table, exactly once.

    `merge_aggs` combine rows with the same key, and `add_derived_columns` computes the other columns.
    Each stored row records its `last_batch`, so a replay skips the keys it has already updated.
    """

    def merge(existing: DataFrame) -> DataFrame:
        applied_keys = existing.where(col("last_batch") == batch_id).select(
            *key_columns
        )
        pending = (
            deltas
            if applied_keys.isEmpty()
            else deltas.join(
                hint_shuffle_join(applied_keys), list(key_columns), "left_anti"
            )
        )
        combined = existing.unionByName(
            pending.withColumn("last_batch", lit(batch_id)), allowMissingColumns=True
        )
        return add_derived_columns(
            combined.groupBy(*key_columns).agg(
                *merge_aggs, F.max("last_batch").alias("last_batch")
            )
        )

    table.rewrite(add_derived_columns(deltas), merge)
