import random
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from hygrolake.llm import queries
from hygrolake.llm.components import connected_components
from hygrolake.llm.hyperminhash import Sketches, compute_registers
from hygrolake.llm.near_dedup import SimilarityConfig, near_duplicates
from tests.llm.samples import (
    count_value_combinations,
    create_documents_df,
    replace_random_words,
    create_df,
    nulls_last_key,
    edge_case_rows,
    prose,
)


def find_component_roots(num_nodes, edges):
    parents = list(range(num_nodes))

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return list(map(find_root, range(num_nodes)))


def brute_force(rows, threshold_percent=75):
    rows = sorted(rows, key=lambda row: nulls_last_key(row[0]))
    shingle_sets = []
    inverted_index = defaultdict(list)
    for i, (_, text) in enumerate(rows):
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""),
        )
        shingle_sets.append(
            {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, bool(words)))
            }
        )
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(i)
    candidate_pairs = {
        pair
        for group in set(map(tuple, inverted_index.values()))
        for pair in combinations(group, 2)
    }
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    roots = find_component_roots(len(rows), edges)
    return Counter(
        (rows[i][0], len(shingle_sets[i]), rows[root][0], i == root)
        for i, root in enumerate(roots)
    )


def numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}w{number}" for number in range(start, stop))


def chain_and_threshold_rows():
    rows = [
        (1, "A b"),
        (2, "a\tB"),
        (3, "É b"),
        (4, "é b"),
        (5, "a\xa0b"),
        (6, "a b c d e"),
        (7, "a b c d"),
    ]
    rows += [
        (100 - step, numbered_words("chain", 10 * step, 10 * step + 104))
        for step in range(30)
    ]
    for shared in range(3, 150, 3):
        for extra, first_id in ((0, 1000), (1, 2000)):
            prefix = f"s{shared}e{extra}"
            rows.append((first_id + shared, numbered_words(prefix, 0, shared + 4)))
            rows.append(
                (
                    first_id + shared + 1,
                    numbered_words(prefix, 0, shared * 4 // 3 + 4 + extra),
                )
            )
    return rows


def duplicate_and_shared_passage_rows():
    base_text, passage = prose(1, 150), prose(2, 60)
    rows = [(i, replace_random_words(base_text, i, 1 + i % 9)) for i in range(500)]
    rows += [(i, prose(3, 50)) for i in range(500, 800)]
    return rows + [(i, f"{passage} {prose(i, 4 + i % 60)}") for i in range(800, 1100)]


# Each case is (rows, Jaccard threshold in percent, block size in bytes).
CASES = {
    "odd rows, chains and the threshold": (
        edge_case_rows() + chain_and_threshold_rows(),
        75,
        1 << 21,
    ),
    "masses in small blocks": (duplicate_and_shared_passage_rows(), 75, 60_000),
    "another threshold": (
        [(i, replace_random_words(prose(i % 20, 100), i, i % 7)) for i in range(80)],
        50,
        1 << 21,
    ),
    "no rows": ([], 75, 1 << 21),
}


@pytest.mark.parametrize("case", CASES)
def test_matches_brute_force(scattered, side_by_side, case):
    def run_case(case):
        rows, threshold_percent, block_bytes = CASES[case]
        result_df = near_duplicates(
            create_documents_df(scattered, rows),
            SimilarityConfig(threshold_percent / 100),
            block_bytes,
        )
        return count_value_combinations(
            result_df, "doc_id", "n_shingles", "component_id", "kept"
        )

    assert side_by_side(run_case) == brute_force(*CASES[case][:2])


@pytest.mark.parametrize(
    ("size", "shared"), [(40, 30), (700, 600), (50_000, 20_000), (50_000, 0)]
)
def test_jaccard_estimates_are_unbiased(size, shared):
    hashes = np.random.default_rng(0).integers(
        0, 2**64, (100, 2 * size - shared), np.uint64
    )
    hash_sets = [
        np.sort(subset) for union in hashes for subset in (union[:size], union[-size:])
    ]
    sketches = Sketches(compute_registers(hash_sets), np.full(len(hash_sets), size))
    estimates = [
        sketches.jaccard(i, np.array([i + 1]))[0] for i in range(0, len(hash_sets), 2)
    ]
    assert np.mean(estimates) == pytest.approx(shared / (2 * size - shared), abs=0.01)


def test_bias_correction_matches_observed_register_collisions():
    registers = compute_registers(
        np.sort(np.random.default_rng(0).integers(0, 2**64, (400, 5000), np.uint64))
    )
    observed = np.mean([(a == b).sum() for a, b in combinations(registers, 2)])
    expected = Sketches(registers, np.full(400, 5000)).chance_matches(0, np.array([1]))[
        0
    ]
    assert expected == pytest.approx(observed, rel=0.1)


def test_connected_components_handles_long_paths_and_star_graph_in_small_batches(
    scattered,
):
    shuffled_nodes = random.Random(0).sample(range(100, 200), 100)
    edges = [
        *pairwise(range(100)),
        *pairwise(shuffled_nodes),
        *((299, leaf) for leaf in range(200, 300)),
        (0, 1),
        (300, 300),
    ]
    components_df = connected_components(
        create_df(scattered, edges, node=pa.int64(), root=pa.int64()),
        links_in_memory=10,
    )
    expected = [
        (node, root)
        for node, root in enumerate(find_component_roots(301, edges))
        if node != root
    ]
    assert sorted(map(tuple, components_df.collect())) == expected


def test_query_matches_brute_force(spark, corpus_dir, corpus_texts):
    assert count_value_combinations(
        queries.near_duplicate_groups(spark, corpus_dir), "*"
    ) == brute_force(corpus_texts)
