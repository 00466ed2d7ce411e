"""Hadoop FileSystem helpers for any storage that Spark can access, since PySpark has no file system API."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's immediate children, or an empty list if it does not exist."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def set_flag(spark: SparkSession, path: str, enabled: bool = True) -> None:
    """Write a flag file: one byte for true, empty for false. An interrupted write reads as false."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.writeBytes("1" if enabled else "")


def has_flag(spark: SparkSession, path: str) -> bool:
    """Return whether the flag file exists and was last set to true by `set_flag`."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).getLen() > 0
    )
