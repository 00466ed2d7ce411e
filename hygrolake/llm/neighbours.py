"""Exact k-nearest-neighbour search by cosine similarity, as a block nested-loop join of queries and vectors.

Each row is shuffled once per block of the other side, so blocks are large. A task processes its two
blocks in tiles, starting with a product of int8-quantised vectors. Each vector's quantisation error is
known, which gives lower and upper bounds on the true cosine. Only pairs whose upper bound reaches the
query's current k-th best score are rescored in double precision, so no true neighbour is missed.
Per-task results are merged with a top-k heap.
"""

import heapq
import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from hygrolake.llm.arrays import is_run_start
from hygrolake.sources.scratch import materialize

# Maximum number of elements in each of a task's working matrices.
_MAX_MATRIX_CELLS = 1 << 20
_VECTORS_PER_TILE = 4096
# Blocks are not split below this many values just to increase parallelism.
_MIN_BLOCK_VALUES = 1 << 18
# Allows for single-precision rounding error in the bounds themselves.
_ROUNDING_TOLERANCE = 1e-6


class QuantisedVectors(NamedTuple):
    """Unit vectors as int8 `codes` with scale factors `steps`. A pair's cosine error is at most the sum of its `margins`."""

    codes: np.ndarray
    steps: np.ndarray
    margins: np.ndarray


def find_nearest_neighbours(
    queries: DataFrame, vectors: DataFrame, k: int = 5, block_values: int = 1 << 23
) -> DataFrame:
    """Return each query's `k` nearest vectors: `query_id`, 1-based `rank`, `vec_id`, and cosine similarity as `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. A query never matches its own
    ID, and ties are broken by smallest ID. Rows are dropped if the ID is null or the vector is null,
    empty, all zeros, or contains a null or non-finite value. Rows with the same ID are deduplicated
    by keeping the smallest vector. Vectors with different dimensions are not compared.

    A task holds one block from each side. Blocks contain about `block_values` values, or fewer if
    tasks would otherwise be idle. The block size does not affect results.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    valid_queries = materialize(_clean_embeddings(queries))
    valid_vectors = materialize(_clean_embeddings(vectors))
    sizes = (
        df.agg(F.sum(F.size("embedding"))).first()[0] or 1
        for df in (valid_queries, valid_vectors)
    )
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_query_blocks, num_vector_blocks = block_counts(*sizes, block_values, tasks)

    def search(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        return search_blocks(query_block, vector_block, k)

    candidates = (
        _replicate_across_blocks(
            valid_queries,
            "query_block",
            num_query_blocks,
            "vector_block",
            num_vector_blocks,
        )
        .cogroup(
            _replicate_across_blocks(
                valid_vectors,
                "vector_block",
                num_vector_blocks,
                "query_block",
                num_query_blocks,
            )
        )
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    by_query = candidates.repartition("query_id").sortWithinPartitions("query_id")
    return by_query.mapInArrow(
        lambda batches: _merge_top_k(batches, k),
        "query_id long, rank int, vec_id long, score double",
    )


def block_counts(
    query_values: int, vector_values: int, block_values: int, tasks: int
) -> tuple[int, int]:
    """Return the number of blocks for each side. For a given number of block pairs, equal block sizes minimise the shuffle."""
    block_size = min(
        block_values,
        max(_MIN_BLOCK_VALUES, math.isqrt(query_values * vector_values // tasks)),
    )
    return math.ceil(query_values / block_size), math.ceil(vector_values / block_size)


def quantise(vectors: np.ndarray) -> QuantisedVectors:
    """Normalise vectors, quantise them to int8 and compute their error margins.

    Quantisation errors with norms a and b change a cosine by at most a + b + ab, and ab <= (a^2 + b^2) / 2.
    """
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    steps = np.abs(unit_vectors).max(axis=1) / 127
    codes = np.rint(unit_vectors / steps[:, None]).astype(np.int8)
    errors = np.linalg.norm(unit_vectors - codes * steps[:, None], axis=1)
    return QuantisedVectors(
        codes,
        steps.astype(np.float32),
        (errors + errors**2 / 2 + _ROUNDING_TOLERANCE).astype(np.float32),
    )


def cosine_bounds(
    queries: QuantisedVectors, vectors: QuantisedVectors
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the cosine similarity of each query-vector pair."""
    upper = _upper_bounds(queries, vectors)
    return upper - np.add.outer(2 * queries.margins, 2 * vectors.margins), upper


def search_blocks(query_block: pa.Table, vector_block: pa.Table, k: int) -> pa.Table:
    """Search one pair of blocks, returning `query_id`, `vec_id` and `score` for each query's `k` nearest vectors."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(query_block) and len(vector_block):
        query_ids, queries = _block_to_numpy(query_block)
        vector_ids, vectors = _drop_excess_duplicates(*_block_to_numpy(vector_block), k)
        tile_size = max(
            1, min(_VECTORS_PER_TILE, _MAX_MATRIX_CELLS // vectors.shape[1])
        )
        tiles = [
            (vector_ids[part], vectors[part], quantise(_rescale(vectors[part])))
            for part in _slices(len(vector_ids), tile_size)
        ]
        for part in _slices(
            len(query_ids), _MAX_MATRIX_CELLS // max(tile_size, vectors.shape[1])
        ):
            results.append(
                _find_top_k_pairs(query_ids[part], _rescale(queries[part]), tiles, k)
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


def _clean_embeddings(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_df = df.where(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _replicate_across_blocks(
    df: DataFrame,
    block_col: str,
    num_blocks: int,
    other_block_col: str,
    num_other_blocks: int,
):
    """Hash each row to one block on its own side of the join, and replicate it for every block on the other side."""
    return df.select(
        "*",
        F.size("embedding").alias("dimensions"),
        pmod(xxhash64("vec_id"), num_blocks).cast("int").alias(block_col),
        explode(sequence(lit(0), lit(num_other_blocks - 1))).alias(other_block_col),
    ).groupBy("dimensions", "query_block", "vector_block")


def _slices(count: int, size: int) -> Iterator[slice]:
    size = max(1, size)
    return (slice(start, start + size) for start in range(0, count, size))


def _block_to_numpy(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return block["vec_id"].to_numpy(), block[
        "embedding"
    ].combine_chunks().flatten().to_numpy().reshape(len(block), -1)


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by powers of two, which preserves cosines and avoids overflow when squaring."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _top_n_per_group(groups: np.ndarray, order: np.ndarray, n: int) -> np.ndarray:
    """Return the indices of the first `n` rows of each group. `order` must keep each group contiguous."""
    positions = np.arange(len(order))
    return order[
        positions - np.maximum.accumulate(positions * is_run_start(groups[order])) < n
    ]


def _drop_excess_duplicates(
    vector_ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep at most k + 1 copies of each vector. Copies tie, so only the first k can rank, plus one in case of a self-match."""
    group_ids = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )[1]
    # Restore the input order so the first tiles are a representative sample, which sets a high pruning threshold for later ones.
    eligible = np.sort(
        _top_n_per_group(group_ids, np.lexsort((vector_ids, group_ids)), k + 1)
    )
    return vector_ids[eligible], vectors[eligible]


def _upper_bounds(queries: QuantisedVectors, vectors: QuantisedVectors) -> np.ndarray:
    # NumPy's matmul is only fast for floats. The integer result is exact as long as it fits in the mantissa.
    dtype = np.float32 if vectors.codes.shape[1] * 127**2 < 2**24 else np.float64
    bounds = queries.codes.astype(dtype) @ vectors.codes.astype(dtype).T
    bounds *= vectors.steps
    bounds *= queries.steps[:, None]
    bounds += vectors.margins
    bounds += queries.margins[:, None]
    return bounds


def _prune_candidates(
    queries: QuantisedVectors, vectors: QuantisedVectors, thresholds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of a tile's top-k candidates. If too many pass, tighten the thresholds using lower bounds."""
    is_candidate = _upper_bounds(queries, vectors) >= thresholds[:, None]
    if np.count_nonzero(is_candidate) > 4 * (k + 1) * len(thresholds):
        lower, upper = cosine_bounds(queries, vectors)
        # Use k + 1, since one candidate may be the query itself.
        is_candidate &= upper >= np.partition(lower, -k - 1, axis=1)[:, [-k - 1]]
    return np.divmod(np.flatnonzero(is_candidate), is_candidate.shape[1])


def _find_top_k_pairs(
    query_ids: np.ndarray,
    queries: np.ndarray,
    tiles: list[tuple[np.ndarray, np.ndarray, QuantisedVectors]],
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scan all tiles, maintaining a running top `k` for each query."""
    quantised_queries = quantise(queries)
    thresholds = np.full(len(queries), -np.inf, np.float32)
    query_rows = np.empty(0, np.int64)
    neighbour_ids = np.empty(0, np.int64)
    scores = np.empty(0)
    for vector_ids, vectors, quantised_vectors in tiles:
        rows, columns = _prune_candidates(
            quantised_queries, quantised_vectors, thresholds, k
        )
        is_not_self = query_ids[rows] != vector_ids[columns]
        rows = rows[is_not_self]
        columns = columns[is_not_self]
        query_rows = np.append(query_rows, rows)
        neighbour_ids = np.append(neighbour_ids, vector_ids[columns])
        scores = np.append(scores, _paired_cosines(queries, rows, vectors, columns))
        top_k = _top_n_per_group(
            query_rows, np.lexsort((neighbour_ids, -scores, query_rows)), k
        )
        query_rows = query_rows[top_k]
        neighbour_ids = neighbour_ids[top_k]
        scores = scores[top_k]
        counts = np.bincount(query_rows, minlength=len(queries))
        thresholds[counts == k] = scores[np.cumsum(counts)[counts == k] - 1]
    return query_ids[query_rows], neighbour_ids, scores


def _paired_cosines(
    queries: np.ndarray, rows: np.ndarray, vectors: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute cosines pair by pair, since a matrix product may round identical vectors differently and break their tie."""
    unique_columns, columns = np.unique(columns, return_inverse=True)
    vectors = _rescale(vectors[unique_columns])
    dot_products = np.empty(len(rows))
    for part in _slices(len(rows), _MAX_MATRIX_CELLS // vectors.shape[1]):
        dot_products[part] = (queries[rows[part]] * vectors[columns[part]]).sum(axis=1)
    return dot_products / (
        np.linalg.norm(queries, axis=1)[rows] * np.linalg.norm(vectors, axis=1)[columns]
    )


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Select and rank each query's top `k` candidates using a heap."""
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "rank": pa.int32(),
            "vec_id": pa.int64(),
            "score": pa.float64(),
        }
    )
    candidates = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    ranked = []
    for query_id, query_candidates in groupby(candidates, itemgetter(0)):
        top_k = heapq.nlargest(
            k, ((score, -vec_id) for _, vec_id, score in query_candidates)
        )
        ranked += [
            (query_id, rank, -negated_id, score)
            for rank, (score, negated_id) in enumerate(top_k, 1)
        ]
        if len(ranked) >= 10_000:
            yield pa.record_batch(list(zip(*ranked)), schema)
            ranked = []
    if ranked:
        yield pa.record_batch(list(zip(*ranked)), schema)
