"""Helpers for building test rows and converting them to DataFrames and Parquet files."""

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hygrolake.sources.tables import SCHEMAS

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
NOON = datetime(2024, 6, 10, 12)
HEADER = "timestamp,temperature_c,temperature_f,humidity_percent"


class Reading(NamedTuple):
    sensor_id: int
    read_at: datetime | None
    temperature_c: float | None
    temperature_f: float | None
    humidity_percent: float | None
    inserted_at: datetime


class Poll(NamedTuple):
    poll_id: int
    sensor_id: int
    polled_at: datetime
    temperature_c: float | None = 20.0
    humidity_percent: float | None = 50.0
    error_text: str | None = None


class LoggerFile(NamedTuple):
    sensor_id: int
    object_key: str
    uploaded_at: datetime
    body: str


def reading(
    read_at: datetime | None,
    humidity: float | None = 50.0,
    celsius: float | None = 20.0,
    **others,
) -> Reading:
    """Build a reading for sensor 1 with no ingestion delay. Fields in `others` override the defaults."""
    fahrenheit = None if celsius is None else celsius * 9 / 5 + 32
    return Reading(1, read_at, celsius, fahrenheit, humidity, read_at or NOON)._replace(
        **others
    )


def make_logger_file(month: str, file_stem: str, *lines: str, **others) -> LoggerFile:
    """Build a CSV logger file with a header for sensor 1, in the partition for `month` (e.g. "2024-06")."""
    object_key = f"raw/readings/year={month[:4]}/month={month[5:]}/{file_stem}.csv.gz"
    return LoggerFile(
        1, object_key, NOON, "".join(f"{line}\r\n" for line in [HEADER, *lines])
    )._replace(**others)


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "readings"
) -> DataFrame:
    """Create a DataFrame from `rows`. `schema` is an input table name or a DDL string."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_table(path: Path, rows: Iterable[tuple], table_name: str) -> str:
    """Write the rows of an input table to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, SCHEMAS[table_name]), path)
    return str(path)


def write_tables(directory: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write every input table to `directory`. Tables missing from `tables` are written empty."""
    for table_name in SCHEMAS:
        write_table(
            directory / f"{table_name}.parquet", tables.get(table_name, []), table_name
        )
    return str(directory)


def read_data_files(directory: Path | str) -> dict[str, bytes]:
    """Return the contents of the data files under `directory`, keyed by relative path."""
    paths = {
        path.relative_to(directory): path for path in Path(directory).rglob("part-*")
    }
    return {
        str(name): path.read_bytes()
        for name, path in paths.items()
        if not str(name).startswith(("_", "."))
    }


def _to_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
