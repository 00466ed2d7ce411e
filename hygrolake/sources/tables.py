"""Input tables and their declared schemas. All timestamps are timezone-naive and represent UTC."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

MEASURES = ("temperature_c", "temperature_f", "humidity_percent")

SCHEMAS = {
    "readings": (
        "sensor_id bigint, read_at timestamp_ntz, temperature_c double, temperature_f double, "
        "humidity_percent double, inserted_at timestamp_ntz"
    ),
    "sensor_polls": (
        "poll_id bigint, sensor_id bigint, polled_at timestamp_ntz, temperature_c double, "
        "humidity_percent double, error_text string"
    ),
    "bronze_files": "sensor_id bigint, object_key string, uploaded_at timestamp_ntz, body string",
    "export_marks": "sensor_id bigint, body string",
    "silver_marks": "sensor_id bigint, body string",
    "panel_requests": "request_id bigint, sensor_id bigint, range_from timestamp_ntz, range_to timestamp_ntz",
    "mail_outages": "outage_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, reason string",
}

# The arrival time column of each table that is read as a stream.
ARRIVAL_TIME_COLUMNS = {
    "readings": "inserted_at",
    "sensor_polls": "polled_at",
    "bronze_files": "uploaded_at",
}


def read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a Parquet file or directory with the declared schema of `table_name`."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def stream_table(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files in a directory or matching a glob pattern, oldest first.

    By default each micro-batch includes all available files.
    """
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def cast_to_readings_schema(df: DataFrame) -> DataFrame:
    """Select the columns of the readings table and cast them to their declared types."""
    return df.select(
        *(
            col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(SCHEMAS["readings"])
        )
    )


def from_single_logger(df: DataFrame, sensor_id: int) -> DataFrame:
    """Convert a single logger's table, which has only `timestamp` and the measures, to the readings schema."""
    timestamp = col("timestamp")
    return cast_to_readings_schema(
        df.withColumns(
            {
                "sensor_id": lit(sensor_id),
                "read_at": timestamp,
                "inserted_at": timestamp,
            }
        )
    )
