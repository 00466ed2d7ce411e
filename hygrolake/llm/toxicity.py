"""A linear toxicity classifier over character n-grams, scaled by naive Bayes log-count ratios.

The scaling follows Wang and Manning ("Baselines and Bigrams", 2012). Features are binary n-gram
indicators without length normalisation, so an insult has the same weight in long and short texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, log, when

from hygrolake.llm.arrays import (
    HASH_MULTIPLIER,
    is_run_start,
    to_binary_array,
    mix64,
    lengths_to_offsets,
    batch_ranges,
    text_batch_ranges,
)
from hygrolake.llm.corpus import sanitize_utf8
from hygrolake.llm.resources import limit_arrow_batch_size
from hygrolake.llm.training import (
    PersistableModel,
    labelled_sample,
    sigmoid,
    logistic_loss,
    minimise,
)
from hygrolake.sources.scratch import scratch_scope

# Maximum n-gram length in characters. The minimum is three.
_MAX_NGRAM_LENGTH = 8
_HASH_BITS = 22
_BATCH_BYTES = 1 << 16
# Split words on whitespace and sentence punctuation. Other symbols are kept, as they may be used to obfuscate a word.
_SEPARATORS_TO_SPACES = bytes.maketrans(b'\t\n\r.,;:!?"()', b" " * 12)
# N-grams with a smaller absolute log-count ratio mostly reflect text length or language.
_MIN_RATIO = 1.5
# Critical value of the likelihood-ratio test (G-test) at p = 0.001.
_CHI_SQUARE_THRESHOLD = 10.83
# Featureless pseudo-examples (one toxic, four clean) added to every fit to keep the bias finite.
_PRIOR_SIGNS = np.array([1, -1, -1, -1, -1])


@dataclass(frozen=True)
class ToxicityModel(PersistableModel):
    """A linear model: a text's log-odds are `bias` plus the `weights` of the `slots` its n-grams hash to."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        max_rows: int = 50_000,
        max_features: int = 8192,
        l2_penalty: float = 1.0,
    ) -> "ToxicityModel":
        """Train on a `training.labelled_sample` of at most `max_rows` texts.

        Spark computes per-class document frequencies and selects the `max_features` most discriminative
        n-grams. Fitting holds two bytes on the driver per selected feature present in each sampled text.
        Unless both classes are present, every text scores the smoothed toxic rate (0.2 with no labels).
        """
        if max_features >= 1 << 16:
            raise ValueError("There can be at most 65,535 features.")
        with scratch_scope(docs.sparkSession):
            sample = limit_arrow_batch_size(
                labelled_sample(docs, labels, label, max_rows)
            )
            slots, ratios = _log_count_ratios(sample, max_features)
            rows = sorted(
                sample.select("doc_id", "label", _encode_features(slots)).collect()
            )
        signs = np.array([2 * row[1] - 1 for row in rows])
        weights, bias = _fit_logistic_regression(
            [row[2] for row in rows], signs, ratios, l2_penalty
        )
        return cls(slots, weights, bias)

    def score(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Add `score`, the probability that `text` is toxic, and `predicted`, 1 if it is at least `threshold`.

        The score depends only on the text, which is not truncated. Null and empty texts are scored by the bias alone.
        """
        slots = self.slots
        weights = self.weights
        bias = self.bias

        @arrow_udf("double")
        def compute_log_odds(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            feature_index = _build_feature_index(slots)
            for texts in batches:
                rows, features = _extract_features(texts, feature_index)
                yield pa.array(
                    bias + np.bincount(rows, weights[features], len(texts)),
                    pa.float64(),
                )

        scored = limit_arrow_batch_size(docs).withColumn(
            "score", sigmoid(compute_log_odds(sanitize_utf8()))
        )
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of row indices and hash slots for the n-grams of each lowercased, space-padded word."""
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    normalised = "".join(padded).encode().translate(_SEPARATORS_TO_SPACES).decode()
    code_points = np.frombuffer(normalised.encode("utf-32-le"), "<u4")
    offsets = lengths_to_offsets(list(map(len, padded)))
    for chunk_start in range(0, len(code_points) - 1, 2 * _BATCH_BYTES):
        starts = np.arange(
            chunk_start, min(chunk_start + 2 * _BATCH_BYTES, len(code_points) - 1)
        )
        rows = np.repeat(
            np.arange(len(texts)),
            np.diff(offsets.clip(chunk_start, chunk_start + len(starts))),
        )
        hashes = (
            mix64(code_points[starts]) ^ code_points[starts + 1]
        ) * HASH_MULTIPLIER
        for length in range(3, _MAX_NGRAM_LENGTH + 1):
            extendable = np.flatnonzero(
                code_points[length - 2 :].take(starts) != ord(" ")
            )
            starts = starts.take(extendable)
            rows = rows.take(extendable)
            hashes = (
                hashes.take(extendable) ^ code_points[length - 1 :].take(starts)
            ) * HASH_MULTIPLIER
            yield rows, (hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64)


def _distinct_pairs(
    rows: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(rows << _HASH_BITS | values)
    pairs = pairs[is_run_start(pairs)]
    return pairs >> _HASH_BITS, pairs & ((1 << _HASH_BITS) - 1)


def _build_feature_index(slots: np.ndarray) -> np.ndarray:
    """Build a lookup table from hash slot to 1-based feature id, with 0 for unselected slots."""
    feature_index = np.zeros(1 << _HASH_BITS, np.uint16)
    feature_index[slots] = np.arange(1, len(slots) + 1)
    return feature_index


def _extract_features(
    texts: pa.Array, feature_index: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row, feature) pairs in `texts` as two parallel arrays."""
    pair_chunks = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for start, stop in text_batch_ranges(texts, _BATCH_BYTES):
        for rows, slots in _hash_ngrams(texts[start:stop]):
            matches = np.flatnonzero(feature_index.take(slots) > 0)
            pair_chunks.append(
                _distinct_pairs(
                    start + rows[matches], feature_index[slots[matches]] - 1
                )
            )
    return _distinct_pairs(*map(np.concatenate, zip(*pair_chunks)))


def _encode_features(slots: np.ndarray) -> Column:
    """Encode the features of `text` as a binary column of packed 16-bit ids."""

    @arrow_udf("binary")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        feature_index = _build_feature_index(slots)
        for texts in batches:
            rows, features = _extract_features(texts, feature_index)
            yield to_binary_array(
                features.astype("<u2"), np.searchsorted(rows, np.arange(len(texts) + 1))
            )

    return encode_batches("text")


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count each slot's per-class document frequency within one partition."""
    counts = np.zeros(2 << _HASH_BITS, np.int32)
    for batch in batches:
        labels = batch["label"].to_numpy()
        for start, stop in text_batch_ranges(batch["text"], _BATCH_BYTES):
            pair_chunks = starmap(
                _distinct_pairs, _hash_ngrams(batch["text"][start:stop])
            )
            rows, slots = _distinct_pairs(*map(np.concatenate, zip(*pair_chunks)))
            np.add.at(counts, 2 * slots + labels[start + rows], np.int32(1))
    seen_slots = np.flatnonzero(counts[::2] | counts[1::2])
    yield pa.record_batch(
        {
            "slot": seen_slots,
            "clean": counts[2 * seen_slots],
            "toxic": counts[2 * seen_slots + 1],
        }
    )


def _log_count_ratios(
    sample: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top slots by G-test statistic and their toxic-to-clean log-count ratios."""
    class_counts = dict(sample.groupBy("label").count().collect())
    n_clean = class_counts.get(0, 0)
    n_toxic = class_counts.get(1, 0)
    if not (n_clean and n_toxic):
        return np.empty(0, np.int64), np.empty(0)
    partial_counts = sample.mapInArrow(
        _count_document_frequencies, "slot long, clean int, toxic int"
    )
    counts = partial_counts.groupBy("slot").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    clean = col("clean")
    toxic = col("toxic")
    toxic_rate = n_toxic / (n_clean + n_toxic)

    def deviance(toxic_count: Column, clean_count: Column) -> Column:
        cells = [
            (toxic_count, toxic_rate * (toxic_count + clean_count)),
            (clean_count, (1 - toxic_rate) * (toxic_count + clean_count)),
        ]
        return 2 * sum(
            when(observed > 0, observed * log(observed / expected)).otherwise(0)
            for observed, expected in cells
        )

    g_statistic = deviance(toxic, clean) + deviance(n_toxic - toxic, n_clean - clean)
    # Smooth with two pseudo-counts, split by class prior, to shrink the count ratios of rare n-grams towards one.
    log_ratio = log(
        ((toxic + 2 * toxic_rate) / n_toxic)
        / ((clean + 2 * (1 - toxic_rate)) / n_clean)
    )
    candidates = counts.where(
        (g_statistic >= _CHI_SQUARE_THRESHOLD) & (F.abs(log_ratio) >= _MIN_RATIO)
    )
    rows = sorted(
        candidates.orderBy(g_statistic.desc(), "slot")
        .limit(max_features)
        .select("slot", log_ratio)
        .collect()
    )
    return np.array([row[0] for row in rows], np.int64), np.array(
        [row[1] for row in rows]
    )


def _fit_logistic_regression(
    encoded_docs: list[bytes], signs: np.ndarray, ratios: np.ndarray, l2_penalty: float
) -> tuple[np.ndarray, float]:
    """Fit logistic regression on ratio-scaled features. Return the weights, multiplied by the ratios, and the bias."""
    counts = np.array([len(doc) // 2 for doc in encoded_docs], np.int64)
    features = np.frombuffer(b"".join(encoded_docs), "<u2")
    offsets = lengths_to_offsets(counts)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1], params[-1]
        loss, derivatives = logistic_loss(_PRIOR_SIGNS * bias)
        loss = loss + l2_penalty * weights @ weights / 2
        gradient = np.append(l2_penalty * weights, derivatives @ _PRIOR_SIGNS)
        for start, stop in batch_ranges(counts + 1, 1 << 20):
            rows = np.repeat(np.arange(stop - start), counts[start:stop])
            batch_features = features[offsets[start] : offsets[stop]].astype(np.int64)
            log_odds = bias + np.bincount(
                rows, (weights * ratios)[batch_features], stop - start
            )
            batch_loss, derivatives = logistic_loss(signs[start:stop] * log_odds)
            derivatives *= signs[start:stop]
            loss += batch_loss
            gradient += np.append(
                ratios * np.bincount(batch_features, derivatives[rows], len(ratios)),
                derivatives.sum(),
            )
        return loss, gradient

    params = minimise(objective, len(ratios) + 1)
    return params[:-1] * ratios, float(params[-1])
