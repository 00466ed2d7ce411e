from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from hygrolake import runtime
from tests.llm.samples import (
    create_documents_df,
    create_df,
    keeps_other_columns,
    edge_case_rows,
    prose,
)

SHARED_PASSAGE = prose(500, 60, words_per_line=60)
SINGLE_LINE_TEXT = prose(501, 200, words_per_line=200)
CLEAN_ROWS = [(i, prose(i, 40 + i, words_per_line=10 + i)) for i in range(100)]
# Synthetic low-quality documents.
LOW_QUALITY_ROWS = [
    (i, prose(i, 80).upper().replace(" ", "$$$ ")) for i in range(100, 120)
]
INJECTED_ROWS = [
    (200, CLEAN_ROWS[5][1]),
    (201, SINGLE_LINE_TEXT),
    (202, SINGLE_LINE_TEXT + " with a new end."),
    (203, f"{prose(502, 90)} {SHARED_PASSAGE} {prose(503, 90)}"),
    (204, f"{prose(504, 90)} {SHARED_PASSAGE} {prose(505, 90)}"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, 1) for doc_id, _ in CLEAN_ROWS] + [
        (doc_id, 0) for doc_id, _ in LOW_QUALITY_ROWS[:15]
    ]
    create_df(spark, labels, doc_id=pa.int64(), quality=pa.int32()).write.parquet(
        str(path / "labels.parquet")
    )
    return path


def test_each_stage_removes_injected_defects_and_preserves_clean_rows(spark, folder):
    docs = create_documents_df(
        spark, CLEAN_ROWS + LOW_QUALITY_ROWS + INJECTED_ROWS
    ).selectExpr("*", "bigint(length(text)) AS n_chars")
    schema, texts_by_stage = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(folder)).write.parquet(str(folder / name))
        docs = spark.read.parquet(str(folder / name))
        rows = docs.collect()
        texts_by_stage.append({row.doc_id: row.text for row in rows})
        assert docs.dtypes == schema and texts_by_stage[-1].items() >= set(CLEAN_ROWS)
        assert all(
            keeps_other_columns(row) and row.n_chars == len(row.text) for row in rows
        )

    assert [sorted(set(texts) - set(range(100))) for texts in texts_by_stage] == [
        [200, 201, 202, 203, 204],
        [201, 202, 203, 204],
        [201, 203, 204],
        [201, 203, 204],
    ]
    assert [
        SHARED_PASSAGE in texts[doc_id]
        for texts in texts_by_stage[2:]
        for doc_id in (203, 204)
    ] == [True, True, True, False]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd rows", "no rows"])
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, folder, side_by_side, name, rows
):
    result = side_by_side(
        lambda name, rows: dict(corpus_pipeline.STAGES)[name](
            spark, create_documents_df(spark, rows), str(folder)
        ).collect()
    )
    assert {row.doc_id for row in result} <= {doc_id for doc_id, _ in rows}
    assert (9006 in {row.doc_id for row in result}) == bool(rows)


def test_end_to_end_run_packs_remaining_documents(spark, folder):
    create_documents_df(
        spark, CLEAN_ROWS + LOW_QUALITY_ROWS + INJECTED_ROWS + CLEAN_ROWS[:3]
    ).write.parquet(str(folder / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(folder)).collect()

    assert Counter(row.doc_id for row in pieces) == Counter(
        [*range(100), 201, 203, 204]
    )
    assert all(
        len(row.ids) == 4 * row.length and row.offset + row.length <= 2048
        for row in pieces
    )


def test_failed_run_resumes_from_checkpoint_unless_input_changed(
    spark, tmp_path, monkeypatch
):
    calls = []
    failure_conditions = ["assert_true(doc_id < 0, 'stopped') IS NULL"]

    def first_stage(spark, docs, data_dir):
        calls.append("first")
        return docs

    def second_stage(spark, docs, data_dir):
        calls.append("second")
        pieces = docs.where(failure_conditions.pop() if failure_conditions else "true")
        return pieces.selectExpr(
            "doc_id",
            "0 AS sequence_id",
            "doc_id AS offset",
            "1 AS length",
            "binary(text) AS ids",
        )

    def run_pipeline(output):
        corpus_pipeline.main(
            [
                f"--data={tmp_path}",
                f"--work={tmp_path}/work",
                f"--output={tmp_path}/{output}",
            ]
        )
        return pq.read_table(tmp_path / output)["ids"].to_pylist()

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    monkeypatch.setattr(runtime, "session", lambda name: spark)
    pq.write_table(
        pa.table({"doc_id": [0], "quality": [1]}), tmp_path / "labels.parquet"
    )
    pq.write_table(
        pa.table({"doc_id": [0], "text": ["aaaa"]}), tmp_path / "documents.parquet"
    )
    with pytest.raises(Exception, match="stopped"):
        run_pipeline("failed")
    assert run_pipeline("resumed") == [b"aaaa"] and calls == [
        "first",
        "second",
        "second",
    ]

    pq.write_table(
        pa.table({"doc_id": [0, 1], "text": ["aaaa", "bbbb"]}),
        tmp_path / "documents.parquet",
    )
    assert run_pipeline("changed") == [b"aaaabbbb"] and calls[3:] == ["first", "second"]
