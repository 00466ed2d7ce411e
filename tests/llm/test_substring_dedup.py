import random
from collections import Counter
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hygrolake.llm import queries
from hygrolake.llm.corpus import select_with_key
from hygrolake.llm.spans import trim_documents, with_content
from hygrolake.llm.substring_dedup import remove_repeated_substrings
from hygrolake.llm.suffix_array import build_plcp_array, build_suffix_array
from tests.llm.samples import (
    count_value_combinations,
    create_documents_df,
    keeps_other_columns,
    nulls_last_key,
    edge_case_rows,
    prose,
)


def brute_force(rows, window_size):
    """Return (doc_id, byte count, removed byte count, removed span count, remaining bytes) for each row."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: nulls_last_key(row[0])):
        data = (text or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                removed_mask[start : start + window_size] = True
            seen.add(data[start : start + window_size])
        num_spans = (np.diff(removed_mask.astype(int), prepend=0) == 1).sum()
        remaining_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        results[doc_id, text] = (
            doc_id,
            len(data),
            removed_mask.sum(),
            num_spans,
            remaining_bytes,
        )
    return [results[row] for row in rows]


def assert_sorts_suffixes(symbols):
    symbols = [*symbols, 0]
    text = np.array(symbols, np.uint16)
    separators = np.flatnonzero(text <= 1)
    distance_to_separator = separators[
        np.searchsorted(separators, np.arange(len(text)))
    ] - np.arange(len(text))
    encoded = text.astype(">u2").tobytes()
    suffix_array = build_suffix_array(text)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: encoded[2 * start :]
    )

    plcp = build_plcp_array(text, suffix_array, distance_to_separator)
    truncated_suffixes = [
        symbols[start : start + distance_to_separator[start]] for start in suffix_array
    ]
    assert plcp[suffix_array].tolist() == [
        0,
        *(
            len(commonprefix(pair))
            for pair in zip(truncated_suffixes, truncated_suffixes[1:])
        ),
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 4), max_size=60))
def test_sorts_suffixes_of_short_texts(symbols):
    assert_sorts_suffixes(symbols)


@pytest.mark.parametrize("alphabet", [2, 5, 257])
def test_sorts_suffixes_of_long_texts_with_repeats_and_runs(alphabet):
    symbols = random.Random(alphabet).choices(range(1, alphabet + 1), k=4000)
    assert_sorts_suffixes(symbols + [2] * 300 + symbols[500:2500] + [3, 2, 4] * 100)


def shared_passages_and_periodic_texts():
    rows = [
        (i, f"{prose(i, 20)} {prose(0, 70)} {prose(100 + i, i)}") for i in range(1, 60)
    ]
    return [
        *rows,
        *enumerate(
            ["a" * 5000, "abc" * 34, "word " * 21, "b" * 100, "c" * 101, "a" * 99], 70
        ),
    ]


def two_letter_alphabet_rows(seed):
    rng = random.Random(seed)
    return [
        (i, "".join(rng.choices("ab", [1, 6], k=rng.randrange(200))))
        for i in range(150)
    ]


# Each case is (rows, window size in bytes, shard size in bytes).
CASES = {
    "odd rows, passages and periods": (
        edge_case_rows() + shared_passages_and_periodic_texts(),
        100,
        1 << 19,
    ),
    "single bytes": (two_letter_alphabet_rows(1), 1, 1000),
    "large shards": (two_letter_alphabet_rows(12), 12, 1 << 19),
    "crowded anchors": (two_letter_alphabet_rows(12), 12, 200),
    "small shards": (two_letter_alphabet_rows(40), 40, 1000),
    "no windows": ([(1, None), (2, "short")], 100, 1 << 19),
    "no rows": ([], 100, 1 << 19),
}


@pytest.mark.parametrize("case", CASES)
def test_matches_brute_force(scattered, side_by_side, case):
    def run_case(case):
        return remove_repeated_substrings(
            create_documents_df(scattered, CASES[case][0]), *CASES[case][1:]
        ).collect()

    cleaned_rows = side_by_side(run_case)
    actual = Counter(
        (row.doc_id, row.n_removed, len(row.removed_spans), bytes(row.kept_bytes))
        for row in cleaned_rows
    )

    assert actual == Counter(
        (doc_id, *rest) for doc_id, _, *rest in brute_force(*CASES[case][:2])
    )
    assert all(map(keeps_other_columns, cleaned_rows))


def test_respects_document_boundaries_and_drops_partial_utf8_characters(spark):
    rows = [
        (1, "abcd"),
        (2, "efgh"),
        (3, "abcdefgh"),
        (4, "éKLMNOPé"),
        (5, "<ĩKLMNOPè>"),
        (6, None),
    ]
    cleaned_df = remove_repeated_substrings(
        create_documents_df(spark, rows).selectExpr("*", "99L AS n_chars"), window=6
    )
    expected = [(*row, 0, 99) for row in rows if row[0] != 5] + [(5, "<>", 8, 2)]
    assert count_value_combinations(
        cleaned_df, "doc_id", "text", "n_removed", "n_chars"
    ) == Counter(expected)


def test_processes_many_spans_of_long_document_in_linear_time(spark):
    docs = spark.range(1).selectExpr(
        "id AS doc_id", "repeat('keep' || repeat('x', 96), int(100000 + id)) AS text"
    )
    spans = select_with_key(docs).selectExpr(
        "*", "explode(sequence(4, 9999999, 100)) AS start"
    )
    spans = spans.withColumn("stop", spans.start + 96)

    assert with_content(spans, docs).groupBy("content").count().collect() == [
        (b"x" * 96, 100_000)
    ]
    assert trim_documents(docs, spans).collect() == [(0, "keep" * 100_000)]


def test_query_matches_brute_force(spark, corpus_dir, corpus_texts):
    expected = Counter(
        (*fields, sha256(remaining_bytes).hexdigest())
        for *fields, remaining_bytes in brute_force(corpus_texts, 100)
    )
    assert (
        count_value_combinations(
            queries.repeated_substring_removal(spark, corpus_dir), "*"
        )
        == expected
    )
