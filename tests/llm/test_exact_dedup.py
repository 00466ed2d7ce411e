import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from hygrolake.llm import queries
from hygrolake.llm.__main__ import main
from hygrolake.llm.corpus import filter_kept_documents
from hygrolake.llm.exact_dedup import ChunkingConfig, find_exact_duplicates
from tests.llm.samples import (
    count_value_combinations,
    create_documents_df,
    keeps_other_columns,
    nulls_last_key,
    edge_case_rows,
    prose,
)

ROWS = [
    *((i, prose(1, 300)) for i in range(10, 40)),
    (50, prose(1, 300).replace(" ", "\t\r\n")),
    (51, prose(1, 300).replace(" ", "\xa0")),
    (52, prose(1, 300).upper()),
    (60, prose(2, 900) + prose(3, 900)),
    (61, prose(3, 900) + prose(2, 900)),
    *((i, f"text {i}") for i in range(100, 500)),
]


def brute_force(rows):
    groups, expected = defaultdict(list), Counter()
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (-len(text or ""), nulls_last_key(doc_id), doc_id)
        )
    for content, group in groups.items():
        for rank, (*_, doc_id) in enumerate(sorted(group)):
            expected[
                doc_id,
                min(group)[2],
                len(group),
                rank == 0,
                sha256(content.encode()).hexdigest(),
            ] += 1
    return expected


@pytest.mark.parametrize(
    ("rows", "chunking"),
    [
        pytest.param(ROWS + edge_case_rows(), ChunkingConfig(), id="odd rows"),
        pytest.param(ROWS, ChunkingConfig(digest_bytes=1), id="digests clash"),
        pytest.param(
            ROWS,
            ChunkingConfig(mean_bytes=8, digest_bytes=1),
            id="too many clashes to list",
        ),
        pytest.param([], ChunkingConfig(), id="no rows"),
    ],
)
def test_matches_brute_force(spark, side_by_side, rows, chunking):
    result_df = side_by_side(
        lambda rows, chunking: find_exact_duplicates(
            create_documents_df(spark, rows), chunking
        )
    )
    assert count_value_combinations(
        result_df, "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    ) == brute_force(rows)


def test_chunks_cover_text_and_are_shift_resistant():
    chunking = ChunkingConfig(mean_bytes=256)
    text = prose(4, 5000).encode()
    chunks = list(chunking.chunks(text))
    shifted_chunks = list(chunking.chunks(b"new start " + text))

    assert b"".join(chunks) == text
    assert all(64 <= len(chunk) <= 1024 for chunk in chunks[:-1])
    assert len(set(chunks) - set(shifted_chunks)) <= 2 < len(chunks)


def test_keeps_one_row_per_duplicate_group_with_all_columns(spark):
    docs = create_documents_df(
        spark,
        [
            (1, "a b"),
            (2, "a  b"),
            (2, "a  b"),
            (2, "c"),
            (None, "d"),
            (3, None),
            (4, ""),
        ],
    )
    deduplicated_rows = filter_kept_documents(
        docs, find_exact_duplicates(docs)
    ).collect()

    assert Counter(row[:2] for row in deduplicated_rows) == Counter(
        [(2, "a  b"), (2, "c"), (None, "d"), (3, None)]
    )
    assert all(map(keeps_other_columns, deduplicated_rows))


def test_query_matches_reference_sql(spark, corpus_dir, corpus):
    expected = corpus.sql(queries.sql_definition("exact_duplicate_groups"))
    assert count_value_combinations(
        queries.exact_duplicate_groups(spark, corpus_dir), *expected.columns
    ) == Counter(expected.fetchall())


def test_cli_writes_query_result(spark, tmp_path):
    create_documents_df(spark, [(1, "a"), (2, "a")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(
        [
            "exact_duplicate_groups",
            "--data",
            str(tmp_path),
            "--output",
            str(tmp_path / "groups"),
        ]
    )
    assert count_value_combinations(
        spark.read.parquet(str(tmp_path / "groups")), "doc_id", "kept"
    ) == {(1, True): 1, (2, False): 1}
