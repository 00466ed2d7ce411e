"""Partitioned Parquet tables with partition-level updates that are safe to retry after a failure."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from posixpath import basename, dirname

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    struct,
    substring_index,
)

from hygrolake import runtime
from hygrolake.functions.columns import ColumnOrName
from hygrolake.operators.ranking import first_per_key_range_partitioned
from hygrolake.sources.files import exists, has_flag, list_dir, set_flag
from hygrolake.sources.scratch import materialize
from hygrolake.sources.storage import (
    appending,
    column_names,
    empty_df,
    balance_file_scan,
    overwrite_table,
)

MONTH_PARTITION_COLUMNS = ("year", "month")

_BUCKET_COLUMN = "bucket"
_IS_STORED_COLUMN = "_is_stored"
_SMALL_FILE_BYTES = 4 << 20


def repartition_by_range(rows: DataFrame, *sort_columns: str) -> DataFrame:
    """Range-partition rows evenly by `sort_columns`.

    The source partition ID breaks ties, so a heavily duplicated key is also split across tasks.
    """
    return (
        rows.withColumn("_from", spark_partition_id())
        .repartitionByRange(*sort_columns, "_from")
        .drop("_from")
    )


@dataclass(frozen=True)
class PartitionedTable:
    """A date-partitioned Parquet table. Concurrent writers are not supported.

    Large partitions are written by multiple tasks, while small ones get a single file. With `sort_by`, each
    write produces sorted, range-partitioned files, which enables data skipping at the cost of a sampling pass.

    `bucket_by` is an integer SQL expression, taken modulo the bucket count to split each partition into
    directories such as `bucket=3of8`. Updates then read and write only the affected buckets. The first
    write fixes the bucket count, and an unbucketed table stays unbucketed.

    Passing `first_by` to a write deduplicates on the partition and `sort_by` columns, keeping the first row
    in that order. It may reference columns outside the schema. Deduplication reuses the write's shuffle.
    """

    spark: SparkSession
    path: str
    schema: str
    sort_by: Sequence[str] = ()
    partition_by: Sequence[str] = MONTH_PARTITION_COLUMNS
    bucket_by: str | None = None

    def partitions_of(self, rows: DataFrame) -> list[tuple]:
        """Collect the distinct partition values in `rows`. Date partitioning keeps the result small."""
        return [
            tuple(row) for row in rows.select(*self.partition_by).distinct().collect()
        ]

    def read(self, partitions: Iterable[tuple] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the others."""
        if partitions is None:
            return self._read_folders([""] if exists(self.spark, self.path) else [])
        return self._read_folders(self._existing_folders(partitions))

    def read_since(self, rows: DataFrame, column: str) -> DataFrame:
        """Read the partitions or buckets of `rows` from their minimum `column` value onward, skipping older files."""
        bucketed_df, partition_columns = self._filed(rows)
        min_by_partition = {
            row[:-1]: row[-1]
            for row in bucketed_df.groupBy(*partition_columns)
            .agg(F.min(column))
            .collect()
        }
        if not min_by_partition:
            return empty_df(self.spark, self.schema)
        lower_bound = lit(str(min(min_by_partition.values()))).cast(
            rows.schema[column].dataType
        )
        return self.read(min_by_partition).where(col(column) >= lower_bound)

    def overwrite(self, rows: DataFrame, first_by: Sequence[ColumnOrName] = ()) -> None:
        """Replace the whole table."""
        self._save(
            rows, lambda df: _overwrite_writer(df, "static"), self.path, first_by
        )

    def insert_missing(
        self,
        affected_df: DataFrame,
        rows: DataFrame,
        key: Sequence[str],
        first_by: Sequence[ColumnOrName] = (),
    ) -> None:
        """Idempotently append the rows whose key does not yet exist in their partition.

        `affected_df` covers the partitions and keys of all `rows` but is cheaper to compute. If the key
        starts with a timestamp, older files are skipped. Existing files are not modified.
        """
        if first_by and set(key) != set(self.sort_by):
            raise ValueError(
                f"With first_by, the key must have the columns of sort_by: {', '.join(self.sort_by)}."
            )
        if exists(self.spark, self.path):
            self.recover()
            join_keys = [*key, *self.partition_by]
            existing_keys_df = self.read_since(affected_df, key[0]).select(*join_keys)
            if first_by:
                # Null keys never match, consistent with the anti join below.
                rows = rows.unionByName(
                    existing_keys_df.dropna().withColumn(_IS_STORED_COLUMN, lit(True)),
                    allowMissingColumns=True,
                )
                first_by = [desc(_IS_STORED_COLUMN), *first_by]
            else:
                rows = rows.join(existing_keys_df.hint("merge"), join_keys, "left_anti")
        self._save(rows, appending, self.path, first_by)

    def upsert(
        self,
        affected_df: DataFrame,
        rows: DataFrame,
        key: Sequence[str],
        update_condition: Column,
    ) -> None:
        """Like `insert_missing`, but also replace the matching `stored` row when `update_condition` holds.

        New keys are appended. Only directories that contain an updated row are rewritten.
        """
        if exists(self.spark, self.path):
            self.recover()
            join_keys = [*key, *self.partition_by]
            existing_df = self.read_since(affected_df, key[0]).select(
                *join_keys, struct("*").alias("stored")
            )
            changes_df = materialize(
                rows.join(existing_df.hint("merge"), join_keys, "left").where(
                    isnull("stored") | update_condition
                )
            )
            updates_df = changes_df.where(isnotnull("stored")).drop("stored")
            updated_keys_df = updates_df.select(*join_keys).hint("merge")
            self.rewrite(
                updates_df,
                lambda df: df.join(updated_keys_df, join_keys, "left_anti").unionByName(
                    updates_df
                ),
            )
            rows = changes_df.where(isnull("stored"))
        self._save(rows, appending, self.path)

    def rewrite(
        self,
        affected_df: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
        first_by: Sequence[ColumnOrName] = (),
    ) -> None:
        """Rewrite the partitions or buckets of `affected_df` by applying `merge` to their existing rows.

        Spark overwrites a partition by deleting its directory and then moving the new one in. A failure
        between those steps would lose data, so the new rows are written to a staging directory first.
        The next update completes an interrupted rewrite from the staged copy.
        """
        self.recover()
        partition_dirs = []
        if exists(self.spark, self.path):
            bucketed_df, partition_columns = self._filed(affected_df)
            partition_dirs = self._existing_folders(
                bucketed_df.select(*partition_columns).distinct().collect()
            )
        merged_df = merge(self._read_folders(partition_dirs))
        if partition_dirs:
            self._exchange(partition_dirs, merged_df, first_by)
        else:
            self._save(
                merged_df,
                lambda df: _overwrite_writer(df, "dynamic"),
                self.path,
                first_by,
            )

    def compact(self, most_small_files: int = 16) -> int:
        """Compact directories with more than `most_small_files` small files and return how many were rewritten."""
        self.recover()
        if not exists(self.spark, self.path):
            return 0
        depth = len(self._filed(empty_df(self.spark, self.schema))[1])
        partition_dir = substring_index(
            substring_index("path", "/", -depth - 1), "/", depth
        ).alias("folder")
        small_files_df = self.spark.read.load(self.path, "binaryFile").where(
            col("length") < _SMALL_FILE_BYTES
        )
        partition_dirs = [
            row.folder
            for row in small_files_df.groupBy(partition_dir)
            .count()
            .where(f"count > {most_small_files}")
            .collect()
        ]
        if partition_dirs:
            self._exchange(partition_dirs, self._read_folders(partition_dirs))
        return len(partition_dirs)

    def recover(self) -> None:
        """Complete an interrupted rewrite. Called at the start of every update."""
        if has_flag(self.spark, self._unpublished):
            self._replace(
                balance_file_scan(
                    self.spark.read.schema(self.schema).parquet(self._pending)
                )
            )
            set_flag(self.spark, self._unpublished, False)

    @property
    def _pending(self) -> str:
        return f"{self.path}/_rewrite/rows"

    @property
    def _unpublished(self) -> str:
        return f"{self.path}/_rewrite/unpublished"

    def _exchange(
        self,
        partition_dirs: Sequence[str],
        rows: DataFrame,
        first_by: Sequence[ColumnOrName] = (),
    ) -> None:
        """Replace the contents of `partition_dirs` with `rows` via the staging directory."""
        self._save(
            rows, lambda df: _overwrite_writer(df, "static"), self._pending, first_by
        )
        emptied_dirs = [
            directory
            for directory in partition_dirs
            if not exists(self.spark, f"{self._pending}/{directory}")
        ]
        set_flag(
            self.spark,
            self._unpublished,
            bool(_list_partition_dirs(self.spark, self._pending)),
        )
        self.recover()
        for directory in emptied_dirs:
            overwrite_table(
                empty_df(self.spark, self.schema).drop(*self.partition_by),
                f"{self.path}/{directory}",
            )

    def _replace(self, staged_df: DataFrame) -> None:
        """Copy staged partitions into the table. The files are already laid out, so no shuffle is needed."""
        partition_columns = [
            name
            for name in (*self.partition_by, _BUCKET_COLUMN)
            if name in staged_df.columns
        ]
        writer = _overwrite_writer(
            staged_df.sortWithinPartitions(*partition_columns, *self.sort_by), "dynamic"
        )
        writer.partitionBy(*partition_columns).parquet(self.path, compression="snappy")

    def _bucket_count(self) -> int:
        directories = [self.path]
        for _ in self.partition_by:
            directories = (
                f"{directory}/{name}"
                for directory in directories
                for name in _list_partition_dirs(self.spark, directory)
            )
        for name in (
            name
            for directory in directories
            for name in list_dir(self.spark, directory)
        ):
            if name.startswith(f"{_BUCKET_COLUMN}="):
                return int(name.rpartition("of")[2])
            if name.endswith(".parquet"):
                return 0
        return runtime.get_table_buckets(self.spark)

    def _filed(self, rows: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return the rows and their partition column names, adding the bucket column if the table is bucketed."""
        if not (num_buckets := self.bucket_by and self._bucket_count()):
            return rows, list(self.partition_by)
        bucket_names = ", ".join(
            f"'{bucket_id}of{num_buckets}'" for bucket_id in range(num_buckets)
        )
        bucket = expr(
            f"array({bucket_names})[int(pmod({self.bucket_by}, {num_buckets}))]"
        )
        return rows.withColumn(_BUCKET_COLUMN, bucket), [
            *self.partition_by,
            _BUCKET_COLUMN,
        ]

    def _existing_folders(self, partitions: Iterable[tuple]) -> list[str]:
        """Return the relative paths of the given partitions or buckets that exist in the table."""
        partition_columns = [*self.partition_by, _BUCKET_COLUMN]
        partition_dirs = [
            "/".join(
                f"{name}={value}" for name, value in zip(partition_columns, values)
            )
            for values in partitions
        ]
        listings = {
            parent: set(list_dir(self.spark, f"{self.path}/{parent}"))
            for parent in set(map(dirname, partition_dirs))
        }
        return [
            directory
            for directory in partition_dirs
            if basename(directory) in listings[dirname(directory)]
        ]

    def _read_folders(self, partition_dirs: Sequence[str]) -> DataFrame:
        if not partition_dirs:
            return empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        scan_df = reader.parquet(
            *(f"{self.path}/{directory}" for directory in partition_dirs)
        )
        return balance_file_scan(scan_df).select(*column_names(self.schema))

    def _save(
        self,
        rows: DataFrame,
        make_writer: Callable[[DataFrame], DataFrameWriter],
        path: str,
        first_by: Sequence[ColumnOrName] = (),
    ) -> None:
        columns = column_names(self.schema)
        bucketed_df, partition_columns = self._filed(
            rows if first_by else rows.select(*columns)
        )
        sort_columns = [*partition_columns, *self.sort_by]
        if first_by:
            deduped_df = first_per_key_range_partitioned(
                bucketed_df, sort_columns, first_by
            )
            new_df = (
                deduped_df.where(isnull(_IS_STORED_COLUMN))
                if _IS_STORED_COLUMN in deduped_df.columns
                else deduped_df
            )
            output_df = new_df.select(*dict.fromkeys([*columns, *partition_columns]))
        else:
            output_df = (
                repartition_by_range(bucketed_df, *sort_columns)
                if self.sort_by
                else bucketed_df.hint("rebalance", *partition_columns)
            )
        make_writer(output_df.sortWithinPartitions(*sort_columns)).partitionBy(
            *partition_columns
        ).parquet(path, compression="snappy")


def _overwrite_writer(rows: DataFrame, mode: str) -> DataFrameWriter:
    return rows.write.mode("overwrite").option("partitionOverwriteMode", mode)


def _list_partition_dirs(spark: SparkSession, path: str) -> list[str]:
    return [name for name in list_dir(spark, path) if "=" in name]
