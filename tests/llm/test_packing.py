import math
import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hygrolake.llm import queries
from hygrolake.llm.packing import pack, sequences
from hygrolake.llm.packing_plan import (
    linear_groups,
    optimal_configurations,
    plan_sequences,
)
from hygrolake.llm.tokens import tokenize_into_pieces
from tests.llm.samples import (
    count_value_combinations,
    create_documents_df,
    create_df,
    keeps_other_columns,
    edge_case_rows,
    prose,
)


def expected_pieces(rows, tokenizer_name=queries.PACKING_TOKENIZER, capacity=2048):
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path(tokenizer_name))
    pieces = Counter()
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    for (doc_id, _), encoding in zip(rows, encodings):
        ids = np.array([*encoding.ids, 0], "<u4")
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            pieces[
                doc_id,
                piece_index,
                start,
                len(ids[start:][:capacity]),
                crc32(ids[start:][:capacity]),
            ] += 1
    return pieces


def count_sequences(packed_rows, capacity):
    """Assert that each sequence is contiguous and within capacity, then return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert all(total <= capacity for total in sequence_lengths.values()) and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def count_planned_sequences(length_counts, capacity, groups=256, small_share=1 / 16):
    """Assert that the packing plan covers every piece, then return its sequence count."""
    runs = plan_sequences(length_counts, capacity, groups, small_share)
    planned_counts = Counter()
    for run in runs:
        assert (
            0
            <= run.free
            == capacity - sum(length * num_pieces for length, num_pieces in run.parts)
            and run.sequences > 0
        )
        for length, num_pieces in run.parts:
            planned_counts[length] += num_pieces * run.sequences
    assert planned_counts == length_counts
    return sum(run.sequences for run in runs)


def test_linear_groups_have_equal_counts_and_round_lengths_up():
    groups = linear_groups({90: 2, 80: 3, 70: 1, 60: 3}, 3)
    assert {size: list(members) for size, members in groups.items()} == {
        90: [(90, 2), (80, 1)],
        80: [(80, 2), (70, 1)],
        60: [(60, 3)],
    }


def test_configurations_reach_known_optimum():
    solution = optimal_configurations([45, 36, 31, 14], [97, 610, 395, 211], 100)
    assert sum(amount for _, amount in solution) == pytest.approx(452.25)


def test_plan_is_optimal_on_best_fit_worst_case():
    length_counts = {510: 6 * 10**9, 270: 6 * 10**9, 260: 6 * 10**9, 230: 12 * 10**9}
    assert count_planned_sequences(length_counts, 1000, small_share=1) == 11 * 10**9
    assert count_planned_sequences(length_counts, 1000, groups=5) <= 9 * 10**9 + 1


@pytest.mark.parametrize("seed", range(40))
def test_plan_covers_all_pieces_for_random_inputs(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 2, 10, 100, 300])
    length_counts = Counter(
        rng.randint(1, capacity) for _ in range(rng.choice([0, 1, 5, 100, 3000]))
    )
    count_planned_sequences(
        length_counts, capacity, rng.choice([1, 3, 32]), rng.choice([0, 0.1, 0.5])
    )


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_pieces_match_reference_tokenizer(spark, name):
    rng = random.Random(0)
    fragments = [
        *" \n\t\x0b\x1c\x85\xa0 ́'.1Σİßﬁ🙂",
        "'s",
        "IT",
        "the",
        "<|endoftext|>",
        "J̌",
        "ᄀ",
        "ᅡ",
    ]
    rows = [(i, "".join(rng.choices(fragments, k=i % 40))) for i in range(600)]
    rows += [(700 + count, "a " * count) for count in (62, 63, 64, 127, 128)] + [
        (900, "x" * 5000),
        *edge_case_rows(),
    ]
    pieces = tokenize_into_pieces(
        create_documents_df(spark, rows),
        queries.resolve_tokenizer_path(name),
        capacity=64,
    )
    result_df = pieces.selectExpr("doc_id", "piece", "start", "length", "crc32(ids)")
    assert count_value_combinations(result_df, "*") == expected_pieces(rows, name, 64)


def test_packing_duplicates_and_skewed_lengths_is_independent_of_partitioning(
    scattered,
):
    rows = [(1, "x" * 30)] * 200 + [
        (i or None, "x" * (1 + i * 7 % 100)) for i in range(400)
    ]
    pieces = create_documents_df(scattered, rows).selectExpr(
        "*", "length(text) AS length", "0 AS piece", "'old' AS offset"
    )
    packed_rows = pack(pieces, capacity=100).collect()
    length_counts = Counter(len(text) for _, text in rows)
    lower_bound = sum(
        amount
        for _, amount in optimal_configurations(
            list(length_counts), list(length_counts.values()), 100
        )
    )

    assert Counter(row[:2] for row in packed_rows) == Counter(rows) and all(
        map(keeps_other_columns, packed_rows)
    )
    assert count_sequences(packed_rows, 100) <= 1.01 * lower_bound
    assert Counter(pack(pieces.repartition(5), capacity=100).collect()) == Counter(
        packed_rows
    )


def test_sequences_contain_token_ids_at_piece_offsets(spark):
    docs = create_documents_df(spark, [(i, prose(i, 3 * i)) for i in range(30)])
    packed_df = pack(
        tokenize_into_pieces(
            docs, queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER), 128
        ),
        128,
    )
    sequences_by_id = {row.sequence_id: row for row in sequences(packed_df).collect()}

    assert all(len(row.ids) == 4 * row.length for row in sequences_by_id.values())
    for piece in packed_df.collect():
        assert (
            sequences_by_id[piece.sequence_id]
            .ids[4 * piece.offset :]
            .startswith(piece.ids)
        )


@pytest.mark.parametrize("length", [None, 0, 101])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack(
            create_df(spark, [(5,), (length,)], length=pa.int64()),
            capacity=100,
            ties=["length"],
        )


def test_handles_empty_input(spark):
    assert pack(
        tokenize_into_pieces(
            create_documents_df(spark, []),
            queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER),
        )
    ).isEmpty()


def test_query_matches_reference_tokenizer_and_packs_efficiently(
    spark, corpus_dir, corpus_texts
):
    packed_rows = queries.packed_pieces(spark, corpus_dir).collect()

    assert Counter(row[:5] for row in packed_rows) == expected_pieces(corpus_texts)
    assert count_sequences(packed_rows, 2048) <= math.ceil(
        1.005 * sum(row.length for row in packed_rows) / 2048
    )
