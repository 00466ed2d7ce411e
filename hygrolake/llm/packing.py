"""Bin-pack document pieces into as few training sequences as possible.

Spark builds a histogram of piece lengths and assigns row numbers in length order. A single packing plan
is computed from the histogram (see `packing_plan`) and joined to the pieces on length and row number.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from hygrolake.functions.columns import alias_columns
from hygrolake.llm.corpus import unpack_row, row_struct
from hygrolake.llm.ordering import with_running_total, with_unique_id
from hygrolake.llm.packing_plan import Run, plan_sequences
from hygrolake.operators.joins import hint_join_by_size, hint_shuffle_join

_PLACEMENT_COLUMNS = [
    "length",
    "first_number",
    "end_number",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


def pack(
    pieces_df: DataFrame,
    capacity: int = 2048,
    num_groups: int = 512,
    small_fraction: float = 1 / 3,
    ties: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Add `sequence_id` and the `offset` within that sequence to rows with a `length`. Both are contiguous from 0.

    Every row is assigned, including duplicates, and no sequence exceeds `capacity`. Rows of equal length
    are ordered by a hash of `ties`, so the result does not depend on partitioning. Raises ValueError if a
    length is null or outside [1, `capacity`]; `tokens.tokenize_into_pieces` never produces such lengths.

    Lengths above `small_fraction` of the capacity count as large and are rounded up within `num_groups` groups.
    A lower fraction lets the plan combine more pieces, which helps when there are few short ones to fill gaps.
    """
    if num_groups < 1 or not 0 <= small_fraction <= 1:
        raise ValueError("Give at least one group, and a small_share from 0 to 1.")
    sort_keys = {"length": col("length").cast("long"), "draw": xxhash64(*ties)}
    keyed_df = with_unique_id(pieces_df.select(row_struct(), *alias_columns(sort_keys)))
    counts = dict(
        keyed_df.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    )
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}.")
    plan_df = _build_placements(
        pieces_df.sparkSession,
        plan_sequences(counts, capacity, num_groups, small_fraction),
        counts,
    )

    numbered_df = with_running_total(
        keyed_df.drop("row").withColumn("one", lit(1)), [*sort_keys, "serial"], "one"
    )
    row_num = col("before")
    joined_df = numbered_df.join(plan_df, "length").where(
        (col("first_number") <= row_num) & (row_num < col("end_number"))
    )
    assignments_df = joined_df.select(
        "serial",
        expr("first_sequence + (before - first_number) div per_sequence").alias(
            "sequence_id"
        ),
        expr("first_offset + (before - first_number) % per_sequence * length").alias(
            "offset"
        ),
    )
    assigned_df = keyed_df.select("serial", "row").join(
        hint_shuffle_join(assignments_df), "serial"
    )
    return unpack_row(
        assigned_df, {"sequence_id": col("sequence_id"), "offset": col("offset")}
    )


def sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed `tokens.tokenize_into_pieces` output to one row per sequence, with `ids` and document offsets."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    grouped_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts.alias("parts")
    )
    return grouped_df.select(
        "sequence_id",
        "length",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def _build_placements(
    spark: SparkSession, runs: list[Run], counts: Mapping[int, int]
) -> DataFrame:
    """Convert the plan to a lookup table that maps each range of piece row numbers to a part of a run."""
    lengths = sorted(counts)
    next_row_nums = dict(
        zip(lengths, accumulate((counts[length] for length in lengths), initial=0))
    )
    rows, first_sequence = [], 0
    for run in runs:
        offset = 0
        for length, num_pieces in run.parts:
            start = next_row_nums[length]
            next_row_nums[length] += num_pieces * run.sequences
            rows.append(
                dict(
                    zip(
                        _PLACEMENT_COLUMNS,
                        (
                            length,
                            start,
                            next_row_nums[length],
                            num_pieces,
                            first_sequence,
                            offset,
                        ),
                    )
                )
            )
            offset += length * num_pieces
        first_sequence += run.sequences
    table = pa.Table.from_pylist(
        rows, pa.schema(dict.fromkeys(_PLACEMENT_COLUMNS, pa.int64()))
    )
    return hint_join_by_size(spark.createDataFrame(table), len(rows))
