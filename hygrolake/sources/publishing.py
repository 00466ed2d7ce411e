"""Publish user-facing tables so that a failed rebuild leaves the previous data intact."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hygrolake.functions.columns import ColumnOrName
from hygrolake.sources.files import exists, qualify_path
from hygrolake.sources.scratch import materialize, scratch_scope
from hygrolake.sources.storage import overwrite_table


def replace_table(
    rows: DataFrame, path: str, order: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Overwrite `path` with `rows`, globally sorted by `order` if given, and return the written table.

    An existing table is not modified until all new rows are materialized in the scratch directory.
    It is unreadable while they are copied in; use `Catalog` to avoid that downtime.
    """
    with scratch_scope(rows.sparkSession):
        if exists(rows.sparkSession, path):
            rows = materialize(rows)
        return overwrite_table(rows.orderBy(*order) if order else rows, path)


@dataclass(frozen=True)
class Catalog:
    """Tables in one `schema` of the Spark catalog, readable by name from any session.

    Each table alternates between two directories under `path` (blue-green). Its location is switched
    only after the write completes, so readers see either the full old version or the full new one.
    """

    spark: SparkSession
    schema: str
    path: str

    def has(self, name: str) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(f"{self.schema}.{name}")

    def read(self, name: str) -> DataFrame:
        """Refresh the table and read the latest version published by any session."""
        self.spark.catalog.refreshTable(f"{self.schema}.{name}")
        return self.spark.table(f"{self.schema}.{name}")

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with `rows`, preserving their order."""
        table = f"{self.schema}.{name}"
        table_exists = self.has(name)
        next_slot = int(table_exists and self._location(table).endswith("/0"))
        location = qualify_path(self.spark, f"{self.path}/{name}/{next_slot}")
        written_df = overwrite_table(rows, location)
        if table_exists and self.spark.table(table).dtypes == written_df.dtypes:
            self.spark.sql(
                "ALTER TABLE IDENTIFIER(:name) SET LOCATION :folder",
                {"name": table, "folder": location},
            )
        else:
            schema_args = {
                "name": self.schema,
                "folder": qualify_path(self.spark, self.path),
            }
            self.spark.sql(
                "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder",
                schema_args,
            )
            if table_exists:
                self._unregister(table)
            self.spark.catalog.createTable(
                table, location, "parquet", written_df.schema
            )
        return self.read(name)

    def _location(self, table: str) -> str:
        metadata_df = self.spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", {"name": table}
        )
        return json.loads(metadata_df.first()[0])["location"]

    def _unregister(self, table: str) -> None:
        """Drop a table whose schema has changed. It must be external, or the drop would delete its files."""
        if self.spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(
                f"{table} was not published by this library, and has other columns."
            )
        self.spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": table})
