"""File and directory helpers that work on any Hadoop file system Spark is configured for."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.isDirectory(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``, recursively."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def _glob_paths(spark: SparkSession, pattern: str) -> list[JavaObject]:
    fs, hadoop_path = resolve_path(spark, pattern)
    return [status.getPath() for status in fs.globStatus(hadoop_path) or ()]


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted names of the files and directories that match the glob ``pattern``."""
    return sorted(path.getName() for path in _glob_paths(spark, pattern))


def glob_parent_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted parent directory names of the files that match the glob ``pattern``."""
    return sorted(path.getParent().getName() for path in _glob_paths(spark, pattern))


def make_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories if the file does not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.createNewFile(hadoop_path)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.rename(hadoop_path, resolve_path(spark, new_path)[1]):
        raise OSError(f"Could not move {path} to {new_path}")
