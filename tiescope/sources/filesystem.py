"""File and directory utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of the entries in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM, since fetching them individually costs three Py4J calls each.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
    return sorted(path.rpartition("/")[2] for path in listing.split("\n") if path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.createNewFile(hadoop_path)
