"""A Bradley-Terry quality classifier trained on pairwise document preferences.

Each text has a latent score, `merit`, that is linear in its features. The probability of preferring one
text to another is the sigmoid of their difference in merit. Merit is only defined up to an additive
constant, so the classification threshold is set at a quantile of the corpus.
"""

import math
import string
from dataclasses import dataclass
from itertools import pairwise
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, explode, floor, lit, xxhash64

from hygrolake.llm.arrays import to_binary_array
from hygrolake.llm.corpus import text_bytes
from hygrolake.llm.resources import limit_arrow_batch_size
from hygrolake.llm.training import (
    PersistableModel,
    labelled_sample,
    sigmoid,
    logistic_loss,
    minimise,
)
from hygrolake.sources.scratch import scratch_scope

# Byte classes whose relative frequencies in a text are used as features.
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\n",
    "stops_and_commas": b".,",
    "exclamations": b"!?",
    "inner_punctuation": b"'\"()-:;",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii": bytes(range(0xC0, 0x100)),
}
_BYTE_CLASS_TABLE = np.array(
    [
        [value in byte_class for value in range(256)]
        for byte_class in _BYTE_CLASSES.values()
    ],
    np.float64,
)
FEATURES = (
    *_BYTE_CLASSES,
    "repeated_words",
    "repeated_word_pairs",
    "doubled_words",
    "repeated_lines",
    "unfinished_lines",
    "log_words",
)

# Merit scores are clipped to this range and binned at this width, which bounds the size of the corpus histogram.
_MERIT_BIN_WIDTH = 1 / 256
_MERIT_RANGE = 128


def text_features(text: bytes) -> np.ndarray:
    """Compute FEATURES over the full text. All but the last are square roots of ratios, to stabilise their variance."""
    words = text.split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    num_words = max(len(words), 1)
    num_lines = max(len(lines), 1)
    ratios = [
        *_BYTE_CLASS_TABLE
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / max(len(text), 1),
        (len(words) - len(set(words))) / num_words,
        (num_words - 1 - len(set(pairwise(words)))) / num_words,
        sum(map(eq, words, words[1:])) / num_words,
        (len(lines) - len(set(lines))) / num_lines,
        sum(line[-1] not in b'.?"' for line in lines) / num_lines,
    ]
    return np.append(np.sqrt(ratios), math.log(num_words) / 10)


@dataclass(frozen=True)
class QualityModel(PersistableModel):
    """A linear model that computes merit as the dot product of `weights` and the text features, plus `offset`.

    Pairwise preferences do not determine the offset. `train` fits it so that merit is the log-odds of a positive label.
    """

    weights: np.ndarray
    offset: float = 0.0

    @classmethod
    def from_preferences(
        cls,
        docs_df: DataFrame,
        preferences_df: DataFrame,
        max_pairs: int = 50_000,
        l2_penalty: float = 0.0002,
    ) -> "QualityModel":
        """Fit on at most `max_pairs` distinct (`winner_id`, `loser_id`) pairs, sampled by hash.

        Pairs with a null or unknown id are ignored. Pass a `reject_fraction` to `classify_quality` for such a model.
        """
        id_cols = ["winner_id", "loser_id"]
        pairs_df = (
            preferences_df.select(*id_cols)
            .dropna()
            .distinct()
            .orderBy(xxhash64(*id_cols), *id_cols)
            .limit(max_pairs)
        )
        doc_ids_df = pairs_df.select(
            explode(array(*id_cols)).alias("doc_id"), lit(1).alias("named")
        )
        doc_ids, _, features = _sample_features(
            docs_df, doc_ids_df, "named", 2 * max_pairs
        )
        row_by_id = {doc_id: row for row, doc_id in enumerate(doc_ids)}
        row_pairs = [
            (row_by_id[winner], row_by_id[loser])
            for winner, loser in pairs_df.collect()
            if winner in row_by_id and loser in row_by_id
        ]
        winners, losers = np.array(row_pairs, np.int64).reshape(-1, 2).T
        return cls(_fit_bradley_terry(features[winners] - features[losers], l2_penalty))

    @classmethod
    def train(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        label_col: str = "quality",
        max_rows: int = 50_000,
        pairs_per_doc: int = 8,
        l2_penalty: float = 0.0002,
    ) -> "QualityModel":
        """Fit on a `training.labelled_sample` of at most `max_rows` texts.

        Each text is paired with at least `pairs_per_doc` texts of the other class, and label 1 is preferred.
        If either class is missing, all texts get the same merit.
        """
        _, is_positive, features = _sample_features(
            docs_df, labels_df, label_col, max_rows
        )
        winners, losers = _sample_pairs(
            np.flatnonzero(is_positive), np.flatnonzero(~is_positive), pairs_per_doc
        )
        weights = _fit_bradley_terry(
            features[winners] - features[losers], l2_penalty * pairs_per_doc
        )
        return cls(weights, _fit_intercept(features @ weights, is_positive))

    def merit(self) -> Column:
        """Return the merit score, computed from the full `text` column alone. Null is treated as empty."""
        weights, offset = self.weights, self.offset

        @arrow_udf("double")
        def merit_udf(texts: pa.Array) -> pa.Array:
            scores = (_feature_matrix(texts) * weights).sum(axis=1) + offset
            return pa.array(scores.clip(-_MERIT_RANGE, _MERIT_RANGE))

        return merit_udf(text_bytes())

    def with_merit(self, docs_df: DataFrame) -> DataFrame:
        """Add the `merit` column."""
        return limit_arrow_batch_size(docs_df).withColumn("merit", self.merit())


def filter_by_quality(
    docs_df: DataFrame, model: QualityModel, reject_fraction: float | None = None
) -> DataFrame:
    """Return the rows `classify_quality` accepts, unchanged. Texts are scanned twice but not shuffled or persisted."""
    return docs_df.where(
        model.merit() >= _quantile_threshold(model.with_merit(docs_df), reject_fraction)
    )


def classify_quality(
    merit_df: DataFrame, reject_fraction: float | None = None, pass_score: float = 0.7
) -> DataFrame:
    """Add `score` and `predicted` to a DataFrame with a `merit` column. The input is scanned twice.

    The threshold is the `reject_fraction` quantile of `merit`. The fraction defaults to the model's
    expected fraction of low-quality documents in the input. Scores follow the model's logistic curve and
    equal `pass_score` at the threshold; `predicted` is 1 at or above it. Rows with equal merit are accepted
    or rejected together, whichever comes closer to the target fraction.
    """
    margin = col("merit") - _quantile_threshold(merit_df, reject_fraction)
    scored_df = merit_df.withColumn(
        "score", sigmoid(margin + math.log(pass_score / (1 - pass_score)))
    )
    return scored_df.withColumn("predicted", (col("score") >= pass_score).cast("int"))


def _quantile_threshold(merit_df: DataFrame, reject_fraction: float | None) -> float:
    """Return the midpoint between merit bins where the fraction of rows below is closest to `reject_fraction`."""
    histogram = sorted(
        merit_df.groupBy(floor(col("merit") / _MERIT_BIN_WIDTH)).count().collect()
    )
    if not histogram:
        return 0.0
    bins, counts = np.array(histogram).T
    centres = (bins + 0.5) * _MERIT_BIN_WIDTH
    num_to_reject = (
        counts @ (1 / (1 + np.exp(centres)))
        if reject_fraction is None
        else reject_fraction * counts.sum()
    )
    thresholds = np.concatenate(
        ([centres[0] - 1], (centres[:-1] + centres[1:]) / 2, [centres[-1] + 1])
    )
    return float(
        thresholds[np.abs(np.append(0, np.cumsum(counts)) - num_to_reject).argmin()]
    )


def _feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.array(list(map(text_features, texts.to_pylist()))).reshape(
        -1, len(FEATURES)
    )


def _sample_features(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, max_rows: int
) -> tuple:
    """Collect a labelled sample and return its sorted document ids, positive-label mask and feature matrix."""

    @arrow_udf("binary")
    def features_udf(texts: pa.Array) -> pa.Array:
        return to_binary_array(
            _feature_matrix(texts), len(FEATURES) * np.arange(len(texts) + 1)
        )

    with scratch_scope(docs_df.sparkSession):
        sample_df = limit_arrow_batch_size(
            labelled_sample(docs_df, labels_df, label_col, max_rows)
        )
        rows = sorted(
            sample_df.select("doc_id", "label", features_udf(text_bytes())).collect()
        )
    features = np.frombuffer(b"".join(row[2] for row in rows)).reshape(
        -1, len(FEATURES)
    )
    return [row[0] for row in rows], np.array([row[1] for row in rows], bool), features


def _sample_pairs(
    positives: np.ndarray, negatives: np.ndarray, pairs_per_doc: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return winner and loser indices from `pairs_per_doc` random matchings, oversampling the minority class."""
    size = max(len(positives), len(negatives)) * bool(len(positives) and len(negatives))
    shuffle = np.random.default_rng(0).permutation
    return tuple(
        np.concatenate(
            [np.resize(shuffle(indices), size) for _ in range(pairs_per_doc)]
        )
        for indices in (positives, negatives)
    )


def _fit_bradley_terry(feature_diffs: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Fit weights by L2-regularised maximum likelihood on winner-minus-loser feature differences."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradients = logistic_loss(feature_diffs @ weights)
        return (
            loss + l2_penalty * weights @ weights / 2,
            gradients @ feature_diffs + l2_penalty * weights,
        )

    return minimise(objective, len(FEATURES))


def _fit_intercept(scores: np.ndarray, is_positive: np.ndarray) -> float:
    """Fit the intercept that calibrates merit scores to the log-odds of their labels.

    A positive pseudo-observation at the median score makes all texts pass by default.
    """
    scores = np.append(scores, np.median(scores) if len(scores) else 0)
    signs = np.append(2.0 * is_positive - 1, 1)

    def objective(intercept: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradients = logistic_loss(signs * (scores + intercept))
        return loss, np.array([gradients @ signs])

    return float(minimise(objective, 1)[0])
