"""Shared classifier utilities: bounded sampling of labelled texts, logistic loss optimisation and model persistence."""

from collections import deque
from collections.abc import Callable
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, pmod, xxhash64

from hygrolake.llm.corpus import sanitize_utf8
from hygrolake.llm.resources import stored_result
from hygrolake.operators.joins import hint_shuffle_join
from hygrolake.sources.scratch import materialize

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


class PersistableModel:
    """Base class that persists a dataclass of scalars and arrays, so other jobs can reuse a trained model."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as a single Parquet row."""
        spark.createDataFrame(
            pa.table({name: [value] for name, value in vars(self).items()})
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        table = spark.read.parquet(path).toArrow()
        return cls(**{name: table[name].to_numpy()[0] for name in table.column_names})


@stored_result
def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for at most `max_rows` labelled documents, sampled by id hash.

    Labels other than 0 and 1, null ids and ids with conflicting labels are dropped. Documents are
    deduplicated by id, keeping the first text in sort order.
    """
    valid_labels = labels.select("doc_id", col(label).cast("int").alias("label")).where(
        col("label").isin(0, 1)
    )
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("other")
    )
    doc_ids = hint_shuffle_join(docs.select("doc_id").distinct())
    eligible = materialize(
        label_ranges.where(col("label") == col("other"))
        .join(doc_ids, "doc_id")
        .drop("other")
    )
    # Pre-filter to about twice the sample size, so the limit does not sort the top rows of every full partition.
    hash_bucket = pmod(xxhash64("doc_id"), max(eligible.count(), 1))
    sampled_labels = (
        eligible.where(hash_bucket < 2 * max_rows)
        .orderBy(hash_bucket, "doc_id")
        .limit(max_rows)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return sampled_docs.groupBy("doc_id", "label").agg(
        F.min(sanitize_utf8()).alias("text")
    )


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def logistic_loss(margins: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the total logistic loss and its derivative at each margin. Positive margins are correct predictions."""
    return np.logaddexp(0, -margins).sum(), (np.tanh(margins / 2) - 1) / 2


def minimise(
    objective: Objective, n_params: int, max_iterations: int = 300
) -> np.ndarray:
    """Find the parameters that minimise a convex function using L-BFGS. `objective` returns its value and gradient."""
    params = np.zeros(n_params)
    history = deque(maxlen=10)
    loss, gradient = objective(params)
    for _ in range(max_iterations):
        step = _lbfgs_direction(gradient, history)
        if -gradient @ step <= 1e-7 * max(1, abs(loss)):
            break
        while (trial := objective(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        if step @ (gradient_delta := trial[1] - gradient) > 0:
            history.append((step, gradient_delta))
        params, (loss, gradient) = params + step, trial
    return params


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the quasi-Newton search direction by two-loop recursion over recent steps and gradient deltas."""
    if not history:
        return -gradient / max(1, np.linalg.norm(gradient))
    direction, alphas = -gradient, []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for step, gradient_delta in history:
        direction += (
            alphas.pop() - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction
