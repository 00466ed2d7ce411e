"""Checkpointing that lets a long multi-stage job resume from its last completed stage."""

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, lower, xxhash64, zeroifnull

from hygrolake.sources.files import has_flag, list_dir, set_flag
from hygrolake.sources.scratch import scratch_scope
from hygrolake.sources.storage import overwrite_table

log = logging.getLogger(__name__)

_COMPLETION_MARKER = "_COMPLETE"


def fingerprint_paths(spark: SparkSession, paths: list[str]) -> str:
    """Return a hash that changes when a file under `paths` is added, removed or rewritten. Only metadata is read."""
    files_df = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files_df.agg(lower(F.hex(zeroifnull(digest)))).first()[0]


def load_or_compute(
    spark: SparkSession, checkpoint_dir: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load a completed checkpoint from `checkpoint_dir`, or write the result of `compute` there and return it.

    Each attempt writes to its own subdirectory, so partial output from an interrupted one is neither read nor deleted.
    """
    for attempt in sorted(list_dir(spark, checkpoint_dir)):
        if has_flag(spark, f"{checkpoint_dir}/{attempt}/{_COMPLETION_MARKER}"):
            log.info("Reusing %s/%s", checkpoint_dir, attempt)
            return spark.read.parquet(f"{checkpoint_dir}/{attempt}")
    path = f"{checkpoint_dir}/{uuid.uuid4().hex}"
    with scratch_scope(spark):
        checkpoint_df = overwrite_table(compute(), path)
    set_flag(spark, f"{path}/{_COMPLETION_MARKER}")
    log.info("Stored %s", path)
    return checkpoint_df
