"""Sharding by contiguous ranges of a Hilbert curve over several metadata columns.

Rows that are close on the curve are close in every column, so per-file min/max statistics enable
data skipping on any of them. Implemented entirely with native Spark expressions.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    element_at,
    expr,
    getbit,
    greatest,
    lit,
    shiftleft,
    shiftright,
    when,
)

from hygrolake import runtime
from hygrolake.functions.columns import alias_columns
from hygrolake.llm.corpus import unpack_row, row_struct
from hygrolake.llm.ordering import with_running_total, with_unique_id
from hygrolake.operators.joins import hint_shuffle_join
from hygrolake.sources.scratch import materialize, scratch_scope

_MAX_BITS = 12


def assign_hilbert_shards(
    rows: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    bits: int = 8,
    weight: str | None = None,
    ties: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add `curve_index`, `shard` and `slot`, the row's zero-based position within its shard in curve order.

    Each of the `dimensions`, of any orderable type, is bucketed into 2**`bits` cells by exact quantiles,
    with nulls in the first cell. Shard sizes differ by at most one row. With a `weight` column, shards are
    balanced by total weight instead, to within one row's weight. A weight that is null or below 1 counts as 1.

    Rows in the same cell are ordered by `ties`, and duplicate rows get consecutive positions. A dense cell
    can be split across shards like any other curve range. With fewer rows than shards, some shards are empty.
    """
    if (
        shards < 1
        or not 1 <= bits <= _MAX_BITS
        or not 1 <= bits * len(dimensions) <= 63
    ):
        raise ValueError(
            f"Give at least one shard and one dimension, 1 to {_MAX_BITS} bits each and 63 in all."
        )
    axes = {f"axis_{i}": col(name) for i, name in enumerate(dimensions)}
    tiebreakers = {f"tie_{i}": col(name) for i, name in enumerate(ties)}
    row_weight = greatest(col(weight).cast("long"), lit(1)) if weight else lit(1)
    keyed = with_unique_id(
        rows.select(
            row_struct(), *alias_columns(axes | tiebreakers), row_weight.alias("load")
        )
    )

    axis_boundaries = runtime.run_concurrently(
        rows.sparkSession,
        *(partial(_compute_cell_boundaries, keyed, axis, bits) for axis in axes),
    )
    cells = keyed.drop("row").withColumns(
        {
            axis: _cell_index(axis, boundaries, bits)
            for axis, boundaries in zip(axes, axis_boundaries)
        }
    )
    indexed = materialize(with_hilbert_index(cells, list(axes), bits))
    sort_keys = ["curve_index", *tiebreakers, "serial"]
    ordered = with_running_total(indexed, sort_keys, "load")
    assignments = ordered.withColumn(
        "shard", _weighted_ntile("load", shards).cast("int")
    )
    if weight:
        unit_weighted = materialize(
            assignments.select(*sort_keys, "shard", lit(1).alias("one"))
        )
        assignments = with_running_total(unit_weighted, sort_keys, "one")
    assignments = materialize(
        assignments.select("serial", "curve_index", "shard", "before")
    )

    shard_offsets = assignments.groupBy("shard").agg(F.min("before").alias("first"))
    joined = keyed.select("serial", "row").join(
        hint_shuffle_join(assignments.join(broadcast(shard_offsets), "shard")), "serial"
    )
    slot = col("before") - col("first")
    return unpack_row(
        joined, {"curve_index": col("curve_index"), "shard": col("shard"), "slot": slot}
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write the output of `assign_hilbert_shards` to a new directory. Each file is a contiguous range of one shard."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").option(
        "maxRecordsPerFile", rows_per_file
    ).parquet(path)


def with_hilbert_index(cells: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Replace the `bits`-bit coordinate columns with `curve_index`, their position on the Hilbert curve.

    Uses Skilling's transform ("Programming the Hilbert curve", 2004). Each step is a separate
    projection, since a single nested expression would double in size with every step.
    """
    first_axis = col(axes[0])
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for name in axes:
            axis = col(name)
            is_set = axis.bitwiseAND(1 << level) != 0
            swap_mask = first_axis.bitwiseXOR(axis).bitwiseAND(low_mask)
            updates = {name: axis.bitwiseXOR(when(is_set, 0).otherwise(swap_mask))}
            cells = cells.withColumns(
                updates
                | {
                    axes[0]: first_axis.bitwiseXOR(
                        when(is_set, low_mask).otherwise(swap_mask)
                    )
                }
            )
    interleaved = [
        shiftleft(getbit(name, lit(level)).cast("long"), level * len(axes) + bit_offset)
        for level in range(bits)
        for bit_offset, name in enumerate(reversed(axes))
    ]
    cells = cells.withColumn(
        "curve_index", reduce(lambda acc, bit: acc + bit, interleaved)
    ).drop(*axes)
    index = col("curve_index")
    for shift in (1, 2, 4, 8, 16, 32):
        cells = cells.withColumn(
            "curve_index", index.bitwiseXOR(shiftright(index, shift))
        )
    return cells


def _weighted_ntile(weight: str, num_buckets: int) -> Column:
    """Split the running total into equal buckets and return the one containing the midpoint of the row's weight."""
    return expr(
        f"(cast(2 * before + {weight} AS decimal(20)) * {num_buckets}) div (2 * total)"
    )


def _compute_cell_boundaries(rows: DataFrame, axis: str, bits: int) -> list:
    """Return, for each cell after the first, the minimum value in it or any later cell, or None if there is none."""
    with scratch_scope(rows.sparkSession):
        counts = with_running_total(rows.groupBy(axis).count(), [axis], "count")
        min_by_cell = dict(
            counts.groupBy(_weighted_ntile("count", 1 << bits))
            .agg(F.min(axis))
            .collect()
        )
    boundaries = [min_by_cell.get(cell) for cell in range(1, 1 << bits)]
    for cell in reversed(range(len(boundaries) - 1)):
        if boundaries[cell] is None:
            boundaries[cell] = boundaries[cell + 1]
    return boundaries


def _cell_index(axis: str, boundaries: list, bits: int) -> Column:
    """Find a value's cell index by binary search over `boundaries`."""
    boundary_array = lit(boundaries)

    def advance(cell: Column, step: Column) -> Column:
        return when(
            element_at(boundary_array, cell + step) <= col(axis), cell + step
        ).otherwise(cell)

    return aggregate(
        lit([1 << level for level in reversed(range(bits))]), lit(0), advance
    )
