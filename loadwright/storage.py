"""Files and folders in whatever storage Spark's paths name."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def exists(spark: SparkSession, path: str) -> bool:
    storage, found = _resolve(spark, path)
    return storage.exists(found)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern with `*`, in order of their names."""
    storage, found = _resolve(spark, pattern)
    return sorted(status.getPath().toString() for status in storage.globStatus(found) or [])


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder; `target` must not exist."""
    storage, found = _resolve(spark, source)
    if exists(spark, target) or not storage.rename(found, _resolve(spark, target)[1]):
        raise OSError(f"cannot move {source} to {target}")
