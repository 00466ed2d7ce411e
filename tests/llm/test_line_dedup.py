import re
from collections import Counter

import pytest

from hygrolake.llm import line_dedup, queries
from hygrolake.llm.line_dedup import LineChunkingConfig, remove_repeated_chunks
from tests.llm.samples import (
    count_value_combinations,
    create_documents_df,
    keeps_other_columns,
    nulls_last_key,
    edge_case_rows,
    prose,
)

NOTICE = prose(0, 240, words_per_line=6)
ROWS = [
    (i, f"{prose(i, 12 * i)}\n{NOTICE}\n{prose(100 + i, 30)}") for i in range(1, 20)
]


def brute_force(rows, chunking=LineChunkingConfig()):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: nulls_last_key(row[0])):
        data, removed_offsets = (text or "").encode(), set()
        line_spans = [
            line.span() for line in re.finditer(rb"[^\n]+", data) if line[0].strip()
        ]
        window_spans = [
            (first[0], last[1])
            for first, last in zip(line_spans, line_spans[chunking.min_lines - 1 :])
        ]
        for start, stop in sorted({*chunking.chunks(data), *window_spans}):
            if data[start:stop] in seen:
                removed_offsets.update(range(start, min(stop + 1, len(data))))
            seen.add(data[start:stop])
        remaining_text = bytes(
            value for offset, value in enumerate(data) if offset not in removed_offsets
        ).decode()
        results[doc_id, text] = doc_id, text and remaining_text, len(removed_offsets)
    return Counter(results[row] for row in rows)


@pytest.mark.parametrize(
    "rows",
    [ROWS + edge_case_rows() + [(30, "same line\n" * 500)], []],
    ids=["odd rows", "no rows"],
)
def test_matches_brute_force(scattered, rows):
    cleaned_rows = remove_repeated_chunks(
        create_documents_df(scattered, rows)
    ).collect()

    assert Counter(
        (row.doc_id, row.text, row.n_removed) for row in cleaned_rows
    ) == brute_force(rows)
    assert all(map(keeps_other_columns, cleaned_rows))


def test_removes_shared_block_at_any_offset_and_keeps_unique_lines(spark):
    cleaned_texts = dict(
        remove_repeated_chunks(create_documents_df(spark, ROWS))
        .select("doc_id", "text")
        .collect()
    )
    notice_lines = set(NOTICE.split("\n"))

    assert cleaned_texts[1] == ROWS[0][1]
    for doc_id, text in ROWS[1:]:
        remaining_lines = set(cleaned_texts[doc_id].split("\n"))
        assert remaining_lines - notice_lines == set(text.split("\n")) - notice_lines
        assert len(remaining_lines & notice_lines) <= len(notice_lines) / 4


@pytest.mark.parametrize("size", [2, 3, 40])
def test_removes_entire_shared_block_from_header_footer_or_body(spark, size):
    block = [f"shared line {number}" for number in range(size)]
    unique_lines = [
        [f"line {number} of text {doc_id}" for number in range(5)]
        for doc_id in range(30)
    ]
    rows = [
        (i, "\n".join(lines[: i % 6] + block + lines[i % 6 :]))
        for i, lines in enumerate(unique_lines)
    ]

    cleaned_texts = dict(
        remove_repeated_chunks(create_documents_df(spark, rows))
        .select("doc_id", "text")
        .collect()
    )

    assert cleaned_texts[0] == rows[0][1]
    assert [
        cleaned_texts[doc_id].splitlines() for doc_id in range(1, 30)
    ] == unique_lines[1:]


def test_empties_duplicate_document_but_keeps_single_shared_line(spark):
    rows = [
        (1, "first\nsecond\nthird"),
        (2, "first\nsecond\nthird"),
        (3, "other\nsecond\nlast"),
        (4, "second"),
    ]
    cleaned_df = remove_repeated_chunks(create_documents_df(spark, rows))
    assert count_value_combinations(cleaned_df, "doc_id", "text") == Counter(
        [rows[0], (2, ""), *rows[2:]]
    )


def test_resolves_hash_collisions_by_comparing_bytes(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_digest", len)
    rows = [(1, "aa\nbb"), (2, "cc\ndd"), (3, "cc\ndd"), (4, "ee\nff")]
    assert count_value_combinations(
        remove_repeated_chunks(create_documents_df(spark, rows)),
        "doc_id",
        "text",
        "n_removed",
    ) == brute_force(rows)


@pytest.mark.parametrize(
    "chunking",
    [
        LineChunkingConfig(),
        LineChunkingConfig(3, 5, 3, 6),
        LineChunkingConfig(1, 1, 1, 1),
    ],
)
def test_chunks_cover_each_line_once_and_respect_size_limits(chunking):
    text = prose(5, 3000, words_per_line=3).replace("a.\n", "a.\n \n").encode()
    chunks = [
        [line for line in text[start:stop].split(b"\n") if line.strip()]
        for start, stop in chunking.chunks(text)
    ]

    assert sum(chunks, []) == [line for line in text.split(b"\n") if line.strip()]
    assert all(
        chunking.min_lines <= len(lines) < chunking.max_lines + chunking.min_lines
        for lines in chunks
    )


def test_query_matches_brute_force(spark, corpus_dir, corpus_texts):
    actual = count_value_combinations(
        queries.repeated_line_removal(spark, corpus_dir), "doc_id", "text", "n_removed"
    )
    assert actual == brute_force(corpus_texts)
