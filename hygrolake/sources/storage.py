"""Helpers for reading and writing plain Parquet tables."""

import random
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from hygrolake.sources.files import exists

# Boundaries, in bytes, for grouping files of similar size.
_FILE_SIZE_BOUNDS = (0, 256 << 10, 1 << 20, 4 << 20, 2**63 - 1)


def column_names(schema: str) -> list[str]:
    """Return the column names in a DDL schema string."""
    return StructType.fromDDL(schema).names


def empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame. `limit(0)` lets the optimizer prune it from unions and joins."""
    return spark.createDataFrame([], schema).limit(0)


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(1, numPartitions=1).select()


def load_recursive(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all files under `path` without partition discovery, or return an empty DataFrame if it does not exist."""
    if not exists(spark, path):
        return empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


def balance_file_scan(scan_df: DataFrame) -> DataFrame:
    """Split a file scan by file size to avoid task skew. Each file is still read once.

    Spark bin-packs the largest files first and adds a 4 MB open cost to each file. In a scan with many
    small files, the few that hold most of the rows would otherwise all be assigned to one task.
    """
    size = col("_metadata.file_size")
    return reduce(
        DataFrame.union,
        (
            scan_df.where((size >= low) & (size < high))
            for low, high in pairwise(_FILE_SIZE_BOUNDS)
        ),
    )


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` and read it back."""
    _isolated_writer(rows).mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def appending(rows: DataFrame) -> DataFrameWriter:
    """Return a writer in append mode."""
    return _isolated_writer(rows).mode("append")


def _isolated_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that commits only its own files.

    By default Hadoop stages all writes under the same application attempt ID, so output from the completed
    tasks of a killed run would be committed with the next run. A random attempt ID prevents that.
    """
    return rows.write.option(
        "mapreduce.job.application.attempt.id",
        random.SystemRandom().randrange(1, 2**31),
    )
