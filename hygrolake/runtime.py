"""Spark session setup, size limits tuned through the Spark conf, and concurrent job execution.

The limits only control how work is distributed. They never affect results.
"""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

BLOCK_ROWS_CONF = "spark.hygrolake.blockRows"
BROADCAST_ROWS_CONF = "spark.hygrolake.broadcastRows"
COOLDOWN_ROWS_CONF = "spark.hygrolake.cooldownRows"
TABLE_BUCKETS_CONF = "spark.hygrolake.tableBuckets"

# Blocks are hash-partitioned across tasks, so each task needs several to balance the load.
_BLOCKS_PER_TASK = 8
MAX_BLOCKS = 32_768
_MIN_BLOCK_ROWS = 12_500
_MAX_IN_MEMORY_SORT_ROWS = 1_000_000


def session(app_name: str = "hygrolake") -> SparkSession:
    """Get or create a session for unattended jobs. Master, memory and parallelism come from `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def get_block_rows(spark: SparkSession, row_count: int) -> int:
    """Return the block size used to split a skewed key in a table with `row_count` rows.

    A table has at most 32,768 blocks regardless of configuration, which bounds the block metadata collected.
    """
    target_blocks = min(
        _BLOCKS_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions")),
        MAX_BLOCKS,
    )
    target_block_rows = int(
        spark.conf.get(
            BLOCK_ROWS_CONF, str(max(_MIN_BLOCK_ROWS, row_count // target_blocks))
        )
    )
    return max(target_block_rows, -(-row_count // MAX_BLOCKS))


def sorting_tasks(spark: SparkSession, row_count: int) -> int:
    """Return the task count for sorting `row_count` rows: a multiple of the core count, capped at one per block."""
    num_cores = spark.sparkContext.defaultParallelism
    tasks_per_core = -(-row_count // (num_cores * _MAX_IN_MEMORY_SORT_ROWS))
    return max(
        1,
        min(num_cores * tasks_per_core, row_count // get_block_rows(spark, row_count)),
    )


def get_max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a narrow table."""
    return int(spark.conf.get(BROADCAST_ROWS_CONF, "1000000"))


def get_max_cooldown_rows(spark: SparkSession) -> int:
    """Return the maximum number of events per series that a task holds in memory to apply a cooldown."""
    return int(spark.conf.get(COOLDOWN_ROWS_CONF, "250000"))


def get_table_buckets(spark: SparkSession) -> int:
    """Return the number of buckets per month partition for a new table."""
    return int(
        spark.conf.get(
            TABLE_BUCKETS_CONF,
            str(max(8, int(spark.conf.get("spark.sql.shuffle.partitions")) // 16)),
        )
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent Spark jobs concurrently, so that one job's stragglers do not leave the cluster idle.

    All jobs finish before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
