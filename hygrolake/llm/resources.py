"""Helpers that limit Python worker memory and the disk usage of multi-step jobs.

Throughout the package, aggregates are materialized before being joined back to their source rows. This
lets Spark split skewed join keys, which it cannot do when the aggregation runs in the same stage as the join.
"""

from collections.abc import Callable
from contextvars import copy_context
from functools import wraps

from pyspark.sql import DataFrame

from hygrolake.sources.scratch import materialize, scratch_scope

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap Arrow batches at 8 MB for the rest of the session, unless a limit is already set. Return `df` unchanged."""
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_BYTES_CONF, "8m")
    return df


def stored_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a step so that it runs eagerly and materializes its result to shared storage.

    The step's first argument must be a DataFrame. Its intermediate shuffle files and scratch tables
    are cleaned up, and executor loss cannot force downstream steps to recompute it.
    """

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        conf = df.sparkSession.conf
        outer_context = copy_context()
        cleanup_was_enabled = conf.get(_SHUFFLE_CLEANUP_CONF) == "true"
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            with scratch_scope(df.sparkSession):
                return outer_context.run(materialize, step(df, *args, **kwargs))
        finally:
            if not cleanup_was_enabled:
                conf.set(_SHUFFLE_CLEANUP_CONF, "false")

    return wrapper
