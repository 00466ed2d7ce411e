"""Connected components of a graph that is too large for one machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, coalesce, col, when

from hygrolake.llm.resources import stored_result
from hygrolake.operators.joins import hint_shuffle_join
from hygrolake.sources.scratch import materialize

EDGE_SCHEMA = "node long, root long"


@stored_result
def connected_components(
    links: DataFrame, links_in_memory: int = 1_000_000
) -> DataFrame:
    """Return one row per connected `node`, with the smallest node in its component as `root`.

    `links` holds undirected edges with EDGE_SCHEMA. Root nodes are omitted from the result. In each
    iteration, tasks contract their local edges into stars. Each edge is then redirected to the smallest
    neighbours of its endpoints, which halves the longest paths.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered, num_edges = [], 0
        for batch in batches:
            buffered.append(
                np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
            )
            if (num_edges := num_edges + len(batch)) >= links_in_memory:
                yield _contract_to_stars(np.hstack(buffered))
                buffered, num_edges = [], 0
        if num_edges:
            yield _contract_to_stars(np.hstack(buffered))

    links = links.select("node", "root").distinct()
    while True:
        links = materialize(
            links.hint("rebalance", "node").mapInArrow(contract_partition, EDGE_SCHEMA)
        )
        parents = links.groupBy("node").agg(F.min("root").alias("parent"))
        # A derived join key forces a shuffle after the aggregation, so Spark can split a high-degree node's skewed partition.
        root_parents = parents.select(
            bitwise_not("node").alias("key"), col("parent").alias("above")
        )
        with_parent = links.join(hint_shuffle_join(parents), "node").withColumn(
            "key", bitwise_not("root")
        )
        with_both_parents = with_parent.join(
            hint_shuffle_join(root_parents), "key", "left"
        )
        is_parent_edge = col("root") == col("parent")
        if with_both_parents.where(
            ~is_parent_edge | col("above").isNotNull()
        ).isEmpty():
            return links.distinct()
        source_node = when(is_parent_edge, col("node")).otherwise(col("parent"))
        links = with_both_parents.select(
            source_node.alias("node"), coalesce("above", "root").alias("root")
        )


def with_root(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the component `root` for each row's `node`. Roots and isolated nodes map to themselves."""
    return df.join(hint_shuffle_join(components), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to the smallest node reachable through `edges`."""
    nodes, edges = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    edges = edges.reshape(2, -1)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
    )
