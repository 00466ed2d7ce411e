"""JDBC source and sink for a readings table in a SQL database."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

_JDBC_BATCH_SIZE = "10000"


@dataclass(frozen=True)
class Database:
    """JDBC connection settings for the table. `properties`, such as credentials, are passed through to the connector."""

    url: str
    table: str = "readings"
    time_column: str = "read_at"
    connections: int = 8
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def scan_options(
        self, lower_bound: datetime, upper_bound: datetime
    ) -> dict[str, str]:
        """Return JDBC options that partition the scan into one time range per connection.

        `lower_bound` and `upper_bound` should span most of the target rows. Rows outside them are still read.
        """
        return {
            **self._options,
            "partitionColumn": self.time_column,
            "lowerBound": lower_bound.isoformat(" "),
            "upperBound": upper_bound.isoformat(" "),
            "fetchsize": _JDBC_BATCH_SIZE,
            "customSchema": f"`{self.time_column}` timestamp_ntz, inserted_at timestamp_ntz",
        }

    def read(
        self, spark: SparkSession, lower_bound: datetime, upper_bound: datetime
    ) -> DataFrame:
        """Read the table. Filters and projections are pushed down to the database."""
        return spark.read.load(
            format="jdbc", **self.scan_options(lower_bound, upper_bound)
        )

    def append(self, readings_df: DataFrame) -> None:
        """Insert rows with at-least-once semantics: a task retried after its commit inserts duplicates."""
        readings_df.write.save(
            format="jdbc", mode="append", batchsize=_JDBC_BATCH_SIZE, **self._options
        )

    @property
    def _options(self) -> dict[str, str]:
        return {
            **self.properties,
            "url": self.url,
            "dbtable": self.table,
            "numPartitions": str(self.connections),
        }
