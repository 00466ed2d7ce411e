import math

import numpy as np
import pyarrow as pa
import pytest

from hygrolake.llm import queries
from hygrolake.llm.neighbours import (
    block_counts,
    cosine_bounds,
    find_nearest_neighbours,
    quantise,
    search_blocks,
)
from tests.llm.samples import create_df


def table(spark, rows):
    vectors_df = create_df(
        spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64())
    )
    return vectors_df.selectExpr(
        "*", "1 AS score", "2 AS query_block", "3 AS dimensions"
    )


def brute_force(query_rows, candidate_rows, k):
    def cosine_similarity(a, b):
        return math.fsum(np.multiply(a, b)) / (math.hypot(*a) * math.hypot(*b))

    neighbours = []
    for query_id, query in query_rows:
        scored = sorted(
            (-cosine_similarity(query, vector), vec_id)
            for vec_id, vector in candidate_rows
            if vec_id != query_id
        )
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return neighbours


def assert_neighbours_match(actual, expected):
    actual, expected = sorted(map(tuple, actual)), sorted(expected)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-14
    )


@pytest.mark.parametrize("dimensions", [1, 3, 64, 1500])
def test_cosine_bounds_are_tight_and_contain_exact_similarity(dimensions):
    vectors = np.random.default_rng(0).standard_t(3, (200, dimensions))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    lower, upper = cosine_bounds(quantise(vectors), quantise(vectors))

    assert quantise(vectors)[0].dtype == np.int8
    assert (lower <= unit_vectors @ unit_vectors.T).all() and (
        unit_vectors @ unit_vectors.T <= upper
    ).all()
    assert np.median(upper - lower) < 0.15


@pytest.mark.parametrize("block_values", [200, 1 << 19])
def test_full_recall_with_clusters_and_many_duplicates(spark, block_values):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(450, 8))
    vectors[::3] = vectors[0]
    vectors[1::9] = vectors[1] + rng.normal(size=(50, 8)) / 1000
    rows = list(enumerate(vectors.tolist()))

    neighbours_df = find_nearest_neighbours(
        table(spark, rows[::7]), table(spark, rows), 5, block_values
    )
    assert_neighbours_match(neighbours_df.collect(), brute_force(rows[::7], rows, 5))


@pytest.mark.parametrize("k", [1, 5, 40])
@pytest.mark.parametrize("dimensions", [2, 24, 1100])
def test_block_search_finds_all_neighbours_across_tiles(dimensions, k):
    rng = np.random.default_rng(2)
    vectors = rng.normal(
        size=(13_000 if dimensions < 1000 else 4000, dimensions)
    ).astype(np.float32)
    vectors[::3] = vectors[0]
    vectors[1::9] = vectors[1] + vectors[1::9] / 100
    ids = rng.permutation(len(vectors))
    block = pa.table({"vec_id": ids, "embedding": list(vectors)})

    vectors_f64 = vectors.astype(np.float64)
    expected = []
    norms = np.linalg.norm(vectors_f64, axis=1)
    for i in range(20):
        scores = (vectors_f64 * vectors_f64[i]).sum(axis=1) / (norms[i] * norms)
        nearest = [j for j in np.lexsort((ids, -scores))[: k + 1] if j != i][:k]
        expected += [
            {"query_id": ids[i], "vec_id": ids[j], "score": scores[j]} for j in nearest
        ]
    assert search_blocks(block[:20], block, k).to_pylist() == expected


def test_block_size_grows_to_limit_after_reaching_full_parallelism():
    assert block_counts(1 << 10, 1 << 16, 1 << 23, tasks=64) == (1, 1)
    assert block_counts(1 << 20, 1 << 26, 1 << 23, tasks=64) == (1, 64)
    assert block_counts(1 << 27, 1 << 33, 1 << 23, tasks=64) == (16, 1024)


def test_ignores_invalid_vectors(spark):
    valid_rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [-1.0, 0.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    vectors_df = table(
        spark,
        [
            *valid_rows,
            valid_rows[1],
            (2, [5.0, 0.0]),
            (None, [1.0, 0.0]),
            *enumerate(invalid_vectors, 10),
        ],
    )
    assert_neighbours_match(
        find_nearest_neighbours(vectors_df, vectors_df).collect(),
        brute_force(valid_rows, valid_rows, 5),
    )


def test_cosine_similarity_is_stable_at_extreme_magnitudes(spark):
    vectors_df = table(spark, [(0, [3e300, 4e300]), (1, [3e-310, 0.0])])
    assert_neighbours_match(
        find_nearest_neighbours(vectors_df, vectors_df).collect(),
        [(0, 1, 1, 0.6), (1, 1, 0, 0.6)],
    )


def test_returns_empty_result_without_queries_or_candidates(spark):
    empty_df = table(spark, [])
    single_row_df = table(spark, [(0, [1.0])])
    assert all(
        find_nearest_neighbours(*inputs).isEmpty()
        for inputs in [
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        ]
    )


def test_query_matches_reference_sql(spark, corpus_dir, corpus):
    expected = corpus.sql(queries.sql_definition("embedding_neighbours")).fetchall()
    assert_neighbours_match(
        queries.embedding_neighbours(spark, corpus_dir).collect(), expected
    )
