"""Find connected components of similar nodes within groups, without materializing all pairs.

A task processes one tile at a time: a whole group, or two blocks of an oversized group. It expands
components by comparing each member only with unvisited members, and emits one edge per merge. Every
block of a large group is first compared with the same small sample of leaders, which connects a large
cluster of near duplicates in one pass. Only members outside the group's largest component are then
compared with every block. Nothing is capped, so the result equals that of an all-pairs comparison.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)

from hygrolake.llm.arrays import is_run_start, rebatch_by_key
from hygrolake.llm.components import EDGE_SCHEMA, connected_components, with_root
from hygrolake.llm.resources import limit_arrow_batch_size, stored_result
from hygrolake.operators.joins import hint_join_by_size, hint_shuffle_join
from hygrolake.sources.scratch import materialize

# Takes a row index and candidate row indices within a batch, and returns the candidates similar to that row.
Test = Callable[[int, np.ndarray], np.ndarray]

_LEADER_BLOCK_DIVISOR = 8


@stored_result
def components_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    test_for: Callable[[pa.RecordBatch], Test],
    block_bytes: int,
) -> DataFrame:
    """Return the `connected_components` of the similar pairs that share a group.

    `members` is a materialized table of `group`, `node` and `bytes`, the size of the node's row in `payloads`.
    `test_for` builds the similarity test for a batch of payload rows. `block_bytes` does not affect results.
    """

    def link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            filter_similar, roots, sides = (
                test_for(batch),
                batch["root"].to_numpy(),
                batch["side"].to_numpy(),
            )
            boundaries = [
                *np.flatnonzero(is_run_start(batch["tile"].to_numpy())),
                len(batch),
            ]
            edges = {
                edge
                for tile in pairwise(boundaries)
                for edge in _find_component_merges(
                    np.arange(*tile), roots, sides, filter_similar
                )
            }
            yield pa.record_batch(
                list(np.array(list(edges), np.int64).reshape(-1, 2).T), ["node", "root"]
            )

    def find_edges(tiles: DataFrame) -> DataFrame:
        tile_payloads = (
            tiles.join(hint_shuffle_join(payloads), "node")
            .repartition("tile")
            .sortWithinPartitions("tile", "node")
        )
        return limit_arrow_batch_size(tile_payloads).mapInArrow(
            link_batches, EDGE_SCHEMA
        )

    group_sizes = members.groupBy("group").agg(
        _block_count(F.sum("bytes"), count("*"), block_bytes).alias("blocks")
    )
    large_groups = materialize(group_sizes.where(col("blocks") > 1))
    num_large_groups = large_groups.count()
    sized_members = members.join(
        hint_join_by_size(large_groups, num_large_groups), "group", "left"
    ).fillna(1, "blocks")
    components = connected_components(find_edges(_build_leader_tiles(sized_members)))
    if not num_large_groups:
        return components
    large_group_members = materialize(
        with_root(sized_members.where(col("blocks") > 1), components)
    )
    return connected_components(
        components.unionByName(
            find_edges(_build_remaining_tiles(large_group_members, block_bytes))
        )
    )


def _block_count(total_bytes: Column, num_members: Column, block_bytes: int) -> Column:
    return least(ceil(total_bytes / block_bytes), num_members)


def _build_leader_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating each group's leaders to all of its tiles."""
    num_blocks = col("blocks")
    hash_bucket = pmod(xxhash64("group", "node"), num_blocks * _LEADER_BLOCK_DIVISOR)
    block_ids = when(hash_bucket == 0, sequence(lit(0), num_blocks - 1)).otherwise(
        array(hash_bucket % num_blocks)
    )
    assignments = members.withColumn("block", explode(block_ids))
    tile = xxhash64("group", "block").alias("tile")
    return assignments.select(
        tile, "node", col("node").alias("root"), lit(0).alias("side")
    )


def _build_remaining_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Build one tile per pair of blocks, skipping pairs where both are in the group's largest component."""
    component_sizes = members.groupBy("group", "root").agg(
        F.sum("bytes").alias("bytes"), count("*").alias("members")
    )
    largest = F.max(struct("bytes", "members", "root"))
    block_counts = component_sizes.groupBy("group").agg(
        largest["root"].alias("core"),
        _block_count(
            F.sum("bytes") - largest["bytes"],
            F.sum("members") - largest["members"],
            block_bytes,
        ).alias("outer"),
        _block_count(largest["bytes"], largest["members"], block_bytes).alias("inner"),
    )
    is_outside_largest = col("root") != col("core")
    num_outer = col("outer")
    num_inner = col("inner")
    node_hash = xxhash64("node")
    other_block = col("other")
    own_block = when(is_outside_largest, pmod(node_hash, num_outer)).otherwise(
        num_outer + pmod(node_hash, num_inner)
    )
    other_blocks = sequence(
        lit(0), when(is_outside_largest, num_outer + num_inner).otherwise(num_outer) - 1
    )
    assignments = members.join(
        hint_join_by_size(materialize(block_counts.where(num_outer > 0))), "group"
    ).withColumn("other", explode(other_blocks))
    tile = xxhash64(
        "group", least(own_block, other_block), greatest(own_block, other_block)
    )
    return assignments.select(
        tile.alias("tile"),
        "node",
        "root",
        signum(own_block - other_block).cast("int").alias("side"),
    )


def _find_component_merges(
    unvisited: np.ndarray, roots: np.ndarray, sides: np.ndarray, filter_similar: Test
) -> Iterator[tuple[int, int]]:
    """Yield the pairs of existing roots that a tile connects. Rows on the same non-zero side are compared in another tile."""
    while len(unvisited) > 1:
        root = int(roots[unvisited[0]])
        is_reached = roots[unvisited] == root
        frontier = unvisited[is_reached].tolist()
        unvisited = unvisited[~is_reached]
        while frontier and len(unvisited):
            row = frontier.pop()
            similar_rows = filter_similar(
                row,
                unvisited[sides[unvisited] != sides[row]] if sides[row] else unvisited,
            )
            if len(similar_rows):
                merged_roots = np.unique(roots[similar_rows])
                yield from ((other_root, root) for other_root in merged_roots.tolist())
                is_reached = (
                    merged_roots.take(
                        merged_roots.searchsorted(roots[unvisited]), mode="clip"
                    )
                    == roots[unvisited]
                )
                frontier = frontier + unvisited[is_reached].tolist()
                unvisited = unvisited[~is_reached]
