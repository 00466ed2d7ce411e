"""Helpers for comparing query results with each other and with reference SQL over the same tables."""

import math
from collections.abc import Iterable
from dataclasses import dataclass

import duckdb
from pyspark.sql import DataFrame, SparkSession

from hygrolake.queries import catalog, load_sql_definition
from hygrolake.sources.tables import SCHEMAS

SNAPSHOTS = ["sample", "busy", "copies", "empty"]


@dataclass(frozen=True)
class Snapshot:
    """A directory of input tables and the Spark session used to query it."""

    spark: SparkSession
    folder: str

    def query(self, name: str) -> DataFrame:
        return catalog()[name](self.spark, self.folder)

    def sql(self, statement: str) -> tuple[list[str], list[tuple]]:
        """Run DuckDB SQL against the tables and return the column names and rows."""
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{self.folder}/{name}.parquet'"
                )
            result = connection.execute(statement)
            return [column[0] for column in result.description], result.fetchall()

    def over_staged(self, statement: str) -> list[tuple]:
        """Query the `staged` CTE, where t is the timestamp and c, f and h are the measures, and return the rows."""
        return self.sql(
            f"WITH staged AS ({load_sql_definition('staged_values')}) {statement}"
        )[1]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in value and type, ignoring row order. Floats are compared with a tolerance."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6g}" if isinstance(value, float) else "" for value in row
    ]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right
