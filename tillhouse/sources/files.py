"""File listing and marker helpers that use the Hadoop FileSystem API to support any storage Spark can read."""

from contextlib import closing
from functools import cache

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

# Parquet write options. The v2 writer delta-encodes increasing IDs, so they take almost no space.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted full paths that match a Hadoop glob pattern."""
    file_system, path = locate(spark, pattern)
    # Concatenate the paths in the JVM to fetch the whole listing in a single Py4J call.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.globStatus(path)
    )
    return (
        sorted(
            set(
                _get_java_class(spark, "scala.Predef")
                .genericWrapArray(paths)
                .mkString("\0")
                .split("\0")
            )
        )
        if paths
        else []
    )


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    file_system, path = locate(spark, location)
    return file_system.exists(path)


def create(spark: SparkSession, location: str, text: str = "") -> None:
    """Write a small text file, failing if it already exists."""
    file_system, path = locate(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, location: str) -> str:
    """Read the contents of a small text file."""
    file_system, path = locate(spark, location)
    with closing(file_system.open(path)) as stream:
        return stream.readAllBytes().decode()


def signature(spark: SparkSession, location: str) -> str:
    """Return a fingerprint of a file or directory (path, size and modification time) for change detection."""
    file_system, path = locate(spark, location)
    size_bytes = file_system.getContentSummary(path).getLength()
    return f"{location}:{size_bytes}:{file_system.getFileStatus(path).getModificationTime()}"


def locate(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Resolve a location to its Hadoop ``FileSystem`` and ``Path``."""
    path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


@cache
def _get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, class_name)
