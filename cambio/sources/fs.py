"""Hadoop file-system access for the shared folders (works for any Hadoop-supported URI)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def filesystem(spark: SparkSession, location: str):
    """The Hadoop ``FileSystem`` and ``Path`` for a location."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = filesystem(spark, location)
    return bool(fs.exists(path))


def write_bytes_once(spark: SparkSession, location: str, data: bytes) -> None:
    """Create a file with ``data`` unless it already exists."""
    fs, path = filesystem(spark, location)
    if fs.exists(path):
        return
    out = fs.create(path, False)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def delete_at_end(spark: SparkSession, location: str) -> None:
    """Have the file system delete a folder of this run when the application ends."""
    fs, path = filesystem(spark, location)
    fs.deleteOnExit(path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Give a folder that this run wrote its final name; fails if the name is taken."""
    fs, path = filesystem(spark, source)
    final = filesystem(spark, target)[1]
    if fs.exists(final) or not fs.rename(path, final):
        raise FileExistsError(target)
