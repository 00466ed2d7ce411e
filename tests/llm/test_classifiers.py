import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from hygrolake.llm import queries
from hygrolake.llm.quality import (
    FEATURES,
    QualityModel,
    filter_by_quality,
    classify_quality,
)
from hygrolake.llm.toxicity import ToxicityModel, _count_document_frequencies
from hygrolake.llm.training import labelled_sample, minimise
from tests.llm.samples import (
    count_value_combinations,
    create_documents_df,
    create_df,
    keeps_other_columns,
    edge_case_rows,
    prose,
)

# These toxic words and text corruptions are synthetic test data.
TOXIC_WORDS = ["grumwick", "pifflex", "wazzock"]
TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " #$% "),
    lambda text: " ".join(text.split()[:2] * 60),
]


def insulting(seed, words):
    return f"{prose(seed, words)} {TOXIC_WORDS[seed % 3]} {prose(seed + 1000, 5)}"


def create_labels_df(spark, rows):
    return create_df(spark, rows, doc_id=pa.int64(), toxic=pa.int32()).withColumn(
        "quality", col("toxic")
    )


@pytest.fixture(scope="module")
def toxicity(spark):
    rows = [
        (i, (insulting if i % 5 == 0 else prose)(i, 10 + i % 90)) for i in range(400)
    ]
    return ToxicityModel.train(
        create_documents_df(spark, rows),
        create_labels_df(spark, [(i, int(i % 5 == 0)) for i in range(400)]),
    )


@pytest.fixture(scope="module")
def mixed_docs(spark):
    """Return a corpus in which every fifth document is corrupted."""
    texts = [prose(i, 20 + i % 200) for i in range(600)]
    return create_documents_df(
        spark,
        [
            (i, text if i % 5 else TEXT_CORRUPTIONS[i % 3](text))
            for i, text in enumerate(texts)
        ],
    )


@pytest.fixture(scope="module")
def quality(spark, mixed_docs):
    return QualityModel.train(
        mixed_docs, create_labels_df(spark, [(i, int(i % 5 != 0)) for i in range(300)])
    )


def test_minimise_converges_on_ill_conditioned_quadratic():
    scales = np.logspace(0, 3, 8)
    centre = np.arange(8.0)
    solution = minimise(
        lambda point: (scales @ (point - centre) ** 2, 2 * scales * (point - centre)), 8
    )
    assert solution == pytest.approx(centre, abs=1e-2)


def test_labelled_sample_ignores_invalid_labels(spark):
    docs = create_documents_df(
        spark,
        [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (5, "e"), (None, "f")],
    )
    labels = create_labels_df(
        spark,
        [(1, 1), (1, 1), (2, 0), (3, 0), (3, 1), (4, None), (5, 7), (6, 1), (None, 1)],
    )
    assert sorted(labelled_sample(docs, labels, "toxic", 10).collect()) == [
        (1, 1, "a"),
        (2, 0, ""),
    ]


def test_labelled_sample_is_bounded_and_independent_of_partitioning(spark, mixed_docs):
    labels = create_labels_df(spark, [(i, i % 2) for i in range(600)])
    sample_a, sample_b = (
        count_value_combinations(
            labelled_sample(mixed_docs.repartition(n), labels, "toxic", 50), "*"
        )
        for n in (1, 4)
    )
    assert sample_a == sample_b and sample_a.total() == 50


def test_detects_single_toxic_word_at_end_of_long_text(spark, toxicity):
    rows = [
        (1, insulting(5001, 60_000)),
        (2, "Wazzock"),
        (3, prose(5002, 50)),
        *edge_case_rows(),
    ]
    scored_rows = toxicity.score(
        create_documents_df(spark, rows).withColumn("score", lit("old"))
    ).collect()

    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 and keeps_other_columns(row) for row in scored_rows
    )
    assert {row.doc_id for row in scored_rows if row.predicted} == {1, 2}
    assert len({row.score for row in scored_rows if not row.text}) == 1


def test_model_save_and_load_preserves_scores(spark, tmp_path):
    docs = create_documents_df(spark, [(1, insulting(1, 300)), (2, None)])
    feature_indices = np.arange(0, 1 << 22, 128)
    models = [
        (
            ToxicityModel(feature_indices, np.sin(feature_indices), -1.0),
            ToxicityModel.score,
        ),
        (ToxicityModel(feature_indices[:0], np.empty(0), -2.0), ToxicityModel.score),
        (QualityModel(np.sin(np.arange(len(FEATURES))), 0.5), QualityModel.with_merit),
    ]
    for i, (model, score_fn) in enumerate(models):
        model.save(spark, f"{tmp_path}/{i}")
        loaded_model = type(model).load(spark, f"{tmp_path}/{i}")
        assert count_value_combinations(
            score_fn(loaded_model, docs), "*"
        ) == count_value_combinations(score_fn(model, docs), "*")


def test_document_frequency_counts_long_text_once_per_ngram():
    (counts,) = _count_document_frequencies(
        [pa.record_batch({"label": [1, 1, 0], "text": ["Ab " * 200_000, "ab.", "ab"]})]
    )
    assert counts.drop_columns("slot").to_pydict() == {
        "clean": [1] * 3,
        "toxic": [2] * 3,
    }


def test_quality_filter_drops_unlabelled_corrupted_text_and_keeps_prose(
    quality, mixed_docs
):
    classified_rows = classify_quality(quality.with_merit(mixed_docs)).collect()
    filtered_df = filter_by_quality(mixed_docs, quality)

    assert all(
        row.predicted == (row.doc_id % 5 != 0) == (row.score >= 0.7)
        for row in classified_rows
    )
    assert filtered_df.columns == mixed_docs.columns
    assert {row.doc_id for row in filtered_df.collect()} == {
        row.doc_id for row in classified_rows if row.predicted
    }


@pytest.mark.parametrize("share", [0, 0.5, 1])
def test_quality_threshold_matches_requested_quantile(quality, mixed_docs, share):
    assert filter_by_quality(mixed_docs, quality, share).count() == pytest.approx(
        600 * (1 - share), abs=3
    )


def test_quality_score_of_edge_case_rows_depends_only_on_text(spark, quality):
    classified_rows = classify_quality(
        quality.with_merit(create_documents_df(spark, edge_case_rows()))
    ).collect()

    assert len(classified_rows) == len(edge_case_rows()) and all(
        0 <= row.score <= 1 and keeps_other_columns(row) for row in classified_rows
    )
    assert len({(row.text or "", row.score) for row in classified_rows}) == len(
        {row.text or "" for row in classified_rows}
    )


def test_learns_ranking_from_pairwise_preferences(spark):
    rows = [(i, prose(i, 120).replace(" ", " # ", i % 10 * 10)) for i in range(200)]
    rng = random.Random(0)
    pairs = [
        (a, b)
        for a, b in (rng.sample(range(100), 2) for _ in range(800))
        if a % 10 < b % 10
    ]
    preferences = create_df(
        spark, [*pairs, (None, 1), (1, 999)], winner_id=pa.int64(), loser_id=pa.int64()
    )
    model = QualityModel.from_preferences(create_documents_df(spark, rows), preferences)
    ids, raw_scores = np.array(
        model.with_merit(create_documents_df(spark, rows[100:]))
        .select("doc_id", "merit")
        .collect()
    ).T
    assert np.corrcoef(ids % 10, raw_scores)[0, 1] < -0.9


@pytest.mark.parametrize(
    "rows", [[], [(1, "some text"), (2, None)]], ids=["no rows", "no labels"]
)
def test_models_trained_without_labels_accept_all_documents(spark, rows):
    docs = create_documents_df(spark, rows)
    labels = create_labels_df(spark, [])
    toxicity_df = ToxicityModel.train(docs, labels).score(docs)
    quality_df = classify_quality(QualityModel.train(docs, labels).with_merit(docs))

    assert [row.predicted for row in toxicity_df.collect()] == [0] * len(rows)
    assert [row.predicted for row in quality_df.collect()] == [1] * len(rows)


@pytest.mark.parametrize(
    ("query", "label", "least_recalls"),
    [
        (queries.toxicity_scores, "toxic", (0.99, 0.9)),
        (queries.quality_scores, "quality", (0.98, 0.99)),
    ],
)
def test_held_out_recall_meets_minimum_per_class(
    spark, data_root, query, label, least_recalls
):
    data_dir = str(data_root / "sf0.1")
    held_out_df = (
        query(spark, data_dir)
        .where("held_out")
        .join(queries.table(spark, data_dir, "labels"), "doc_id")
    )
    confusion_matrix = count_value_combinations(held_out_df, label, "predicted")
    for true_label, min_recall in enumerate(least_recalls):
        assert (
            confusion_matrix[true_label, true_label]
            >= min_recall
            * (confusion_matrix[true_label, 0] + confusion_matrix[true_label, 1])
            > 0
        )


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.quality_scores])
def test_scores_ignore_held_out_labels_and_metadata(spark, corpus_dir, tmp_path, query):
    labels = queries.table(spark, corpus_dir, "labels")
    flipped_labels = {
        name: labels[name].bitwiseXOR(queries.is_held_out().cast("int"))
        for name in ("quality", "toxic")
    }
    labels.withColumns(flipped_labels).write.parquet(str(tmp_path / "labels.parquet"))
    docs = queries.table(spark, corpus_dir, "documents").select("doc_id", "text")
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert count_value_combinations(
        query(spark, str(tmp_path)), "*"
    ) == count_value_combinations(query(spark, corpus_dir), "*")
