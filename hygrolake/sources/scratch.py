"""Intermediate tables in the cluster's shared scratch directory, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from hygrolake.sources.files import get_fs_and_path
from hygrolake.sources.storage import overwrite_table

SCRATCH_DIR_CONF = "spark.checkpoint.dir"

_scoped_tables: ContextVar[list[str] | None] = ContextVar(
    "scratch tables", default=None
)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if scratch_dir := spark.conf.get(SCRATCH_DIR_CONF, None) or sc.getCheckpointDir():
        return scratch_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SCRATCH_DIR_CONF} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hygrolake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory. If none is set, only local mode falls back to a temp directory."""
    return f"{_get_scratch_root(spark)}/hygrolake/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to a scratch table and read them back, to avoid recomputation and truncate lineage.

    The table is deleted when the enclosing `scratch_scope` exits, or at application exit if there is none.
    """
    path = new_scratch_path(rows.sparkSession, "scratch")
    materialized_df = overwrite_table(rows, path)
    if (scratch_paths := _scoped_tables.get()) is not None:
        scratch_paths.append(path)
    else:
        fs, hadoop_path = get_fs_and_path(rows.sparkSession, path)
        fs.deleteOnExit(hadoop_path)
    return materialized_df


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that `materialize` created in the block, so streaming jobs do not accumulate them."""
    scratch_paths: list[str] = []
    token = _scoped_tables.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for path in scratch_paths:
            fs, hadoop_path = get_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)
